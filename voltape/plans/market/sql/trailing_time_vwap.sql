SELECT trade_id, contract_id, count(*) OVER recent AS n_trades,
       sum(qty) OVER recent / 1000 AS volume,
       sum(px::HUGEINT * qty) OVER recent / sum(qty) OVER recent / 100 AS vwap
FROM ${usable_trades}
WINDOW recent AS (
    PARTITION BY contract_id ORDER BY epoch_us(trade_exec_time) RANGE 899999999 PRECEDING
)
