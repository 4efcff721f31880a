WITH settings AS MATERIALIZED (
    SELECT *, 5 AS short_window, 20 AS long_window, 5 AS ema_short_span, 20 AS ema_long_span,
           -300 AS gate
    FROM (VALUES (1, 5), (2, 2), (3, 10)) t(variant, threshold)
), results AS (
    SELECT *, timezone('UTC', datetime_begin)::DATE AS signal_date FROM ${scored_settings}
), choices AS (
    SELECT power_price_area, delivery_date, variant, threshold,
           coalesce(sum(r.profit) FILTER (delivery_date - signal_date BETWEEN 1 AND 14), 0)
               AS training_profit,
           count(*) FILTER (signal_date = delivery_date) AS n_signals,
           coalesce(sum(r.profit) FILTER (signal_date = delivery_date), 0) AS profit
    FROM (
        SELECT DISTINCT power_price_area, timezone('UTC', datetime_begin)::DATE AS delivery_date,
                        variant, threshold
        FROM ${tape_rows}, settings
    )
    LEFT JOIN results r USING (power_price_area, variant)
    GROUP BY 1, 2, 3, 4
    QUALIFY training_profit >= max(training_profit) OVER (
        PARTITION BY power_price_area, delivery_date
    ) - 1e-6
)
SELECT DISTINCT ON (power_price_area, delivery_date) * EXCLUDE (variant)
FROM choices ORDER BY variant
