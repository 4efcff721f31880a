SELECT timezone('UTC', received_at)::DATE AS received_date,
       count(*) AS n_rows,
       count(DISTINCT trade_id) AS n_trades,
       count(DISTINCT trade_id) FILTER (c.contract_id IS NULL) AS n_unknown_contract,
       count(DISTINCT trade_id) FILTER (trade_exec_time IS NULL OR px IS NULL OR qty IS NULL)
           AS n_incomplete,
       count(DISTINCT trade_id) FILTER (qty <= 0) AS n_bad_quantity,
       count(DISTINCT trade_id) FILTER (received_at > trade_exec_time + INTERVAL 30 SECOND)
           AS n_late,
       count(DISTINCT trade_id) FILTER (received_at < trade_exec_time) AS n_early,
       count(DISTINCT trade_id) FILTER (
           prod = 'XBID_Hour_Power' AND received_at >= dlvrystart - INTERVAL 2 HOUR
           AND trade_exec_time BETWEEN dlvrystart - INTERVAL 4 HOUR AND dlvrystart - INTERVAL 2 HOUR
       ) AS n_missed_deadline
FROM trades t LEFT JOIN contract_info c ON t.contract_id = c.contract_id
GROUP BY 1
