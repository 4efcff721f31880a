WITH end_to_end AS (
    SELECT *, (sum(qty) OVER (PARTITION BY contract_id ORDER BY trade_exec_time, trade_id))::BIGINT
                  AS reached
    FROM ${usable_trades}
), parts AS (
    SELECT *, least(reached, 100000 * bar_number)
        - greatest(reached - qty, 100000 * (bar_number - 1))
                  AS lots
    FROM (
        SELECT *, unnest(generate_series((reached - qty) // 100000, reached // 100000 + 1))
            AS bar_number
        FROM end_to_end
    )
)
SELECT contract_id, bar_number, count(*) AS n_trades,
       min(trade_exec_time) AS first_trade_time, max(trade_exec_time) AS last_trade_time,
       sum(lots) / 1000 AS volume, sum(px::HUGEINT * lots) / sum(lots) / 100 AS vwap
FROM parts
WHERE lots > 0
GROUP BY ALL
