SELECT power_price_area, datetime_begin, first_seq, count(*) AS n_trades,
       arg_min(trade_exec_time, seq) AS started_at, arg_max(trade_exec_time, seq) AS ended_at,
       sum(qt) AS volume, max(vwap_short - vwap_long) AS peak_gap
FROM (
    SELECT *, 1 + max(if(signal, 0, seq)) OVER (
               PARTITION BY power_price_area, datetime_begin ORDER BY seq
           ) AS first_seq
    FROM ${tape_indicators}
)
WHERE signal
GROUP BY ALL
