-- All rows of the feed, numbered in each contract's execution order.
SELECT *, contract_id AS grp,
       row_number() OVER (PARTITION BY contract_id ORDER BY trade_exec_time NULLS LAST, trade_id)
           AS seq
FROM trades
