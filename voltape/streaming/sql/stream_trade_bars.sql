WITH barred_trades AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, trade_exec_time) AS bar_start
    FROM ${usable_trades}
    WHERE received_at < bar_start + INTERVAL 15 MINUTE
)
FROM ${bars_of_trades}
