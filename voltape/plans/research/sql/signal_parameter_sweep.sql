WITH settings AS MATERIALIZED (
    SELECT row_number() OVER () AS variant, *
    FROM (VALUES (5, 20), (10, 50)) w(short_window, long_window),
         (VALUES (5, 20), (3, 10)) s(ema_short_span, ema_long_span),
         (VALUES (2), (5), (10)) t(threshold),
         (VALUES (-150), (-300), (-450)) g(gate)
)
SELECT short_window, long_window, ema_short_span, ema_long_span, threshold, gate,
       count(limit_price) AS n_signals, count(profit) AS n_scored,
       coalesce(sum(profit), 0) AS total_profit, avg(limit_price) AS mean_limit_price
FROM settings LEFT JOIN ${scored_settings} USING (variant)
GROUP BY ALL
