WITH ticks AS MATERIALIZED ${tape_ticks},
spans(span) AS (VALUES (2), (3), (5), (10), (20), (50)),
errors AS (
    SELECT power_price_area, span, count(*) AS n_scored, avg(abs(px / 100 - ema)) AS mae,
           mae - min(mae) OVER (PARTITION BY power_price_area) <= 1e-9 AS is_close
    FROM ticks t JOIN ${moving_averages} m ON m.grp = t.grp AND m.seq = t.seq - 1
    WHERE px IS NOT NULL
    GROUP BY 1, 2
)
SELECT * EXCLUDE (is_close),
       span = min(span) FILTER (is_close) OVER (PARTITION BY power_price_area) AS is_best
FROM errors
