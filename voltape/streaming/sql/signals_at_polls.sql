-- Evaluates each row of polls (power_price_area, datetime_begin, emitted_at, spot,
-- forecasted_delta), which the including query supplies, from scratch; keeps the first signal.
WITH ticks AS MATERIALIZED (
    SELECT * EXCLUDE (seq),
           dense_rank() OVER (ORDER BY power_price_area, datetime_begin, emitted_at) AS grp,
           row_number() OVER (PARTITION BY power_price_area, datetime_begin,
               emitted_at ORDER BY t.seq)
               AS seq
    FROM polls JOIN ${tape_with_polls} t USING (power_price_area, datetime_begin)
    WHERE first_seen <= emitted_at AND forecasted_delta + 300 < -1e-9
)
SELECT DISTINCT ON (power_price_area, datetime_begin)
       power_price_area, datetime_begin, emitted_at, trade_id, trade_exec_time,
       vwap_short, vwap_long, ema_short, ema_long, spot, forecasted_delta
FROM ${ticks_with_indicators}
WHERE vwap_short - vwap_long - 5 > 1e-9 AND vwap_short - spot > 1e-9 AND ema_short - ema_long > 1e-9
ORDER BY emitted_at, seq
