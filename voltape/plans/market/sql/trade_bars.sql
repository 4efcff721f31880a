WITH barred_trades AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, trade_exec_time) AS bar_start FROM ${usable_trades}
)
FROM ${bars_of_trades}
