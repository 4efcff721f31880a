-- A poll can differ from the one before only if a trade, a price or a load row came in between.
WITH deliveries AS MATERIALIZED (
    SELECT DISTINCT power_price_area, power_grid, datetime_begin AS delivery
    FROM ${tape_with_polls} JOIN dim_power_price_area USING (power_price_area)
), prices AS MATERIALIZED (
    SELECT *, time_bucket(INTERVAL 1 HOUR, datetime_begin) AS delivery
    FROM day_ahead
    WHERE auction = 'DA' AND granularity = '15_MIN' AND trading_venue = 'MAIN_EXCHANGE'
      AND value_unit = 'EUR/MWh' AND value_type = 'price' AND data_provider = 'PUBLIC_FEED'
      AND NOT own_trade
), load_looks AS MATERIALIZED (
    SELECT DISTINCT power_grid, delivery, greatest(delivery - INTERVAL 4 HOUR, first_seen) AS look
    FROM deliveries JOIN (
        SELECT DISTINCT power_grid, time_bucket(
            INTERVAL 30 SECOND, row_insert_datetime + INTERVAL 29999999 MICROSECOND
        ) AS first_seen
        FROM ${load_sides}
    ) USING (power_grid)
    WHERE first_seen < delivery - INTERVAL 2 HOUR
), looks AS (
    SELECT power_price_area, delivery, look FROM load_looks
    JOIN deliveries USING (power_grid, delivery)
    UNION
    SELECT power_price_area, datetime_begin, first_seen FROM ${tape_with_polls}
    UNION
    SELECT power_price_area, delivery,
           time_bucket(INTERVAL 30 SECOND, row_insert_datetime + INTERVAL 29999999 MICROSECOND)
               AS look
    FROM prices
    WHERE look >= delivery - INTERVAL 4 HOUR AND look < delivery - INTERVAL 2 HOUR
), seen_spot AS (
    SELECT power_price_area, delivery, look, avg(fact_value) FILTER (isfinite(fact_value)) AS spot
    FROM (
        FROM looks JOIN prices USING (power_price_area, delivery)
        WHERE row_insert_datetime <= look
        QUALIFY rank() OVER (
            PARTITION BY power_price_area, datetime_begin, look ORDER BY row_insert_datetime DESC
        ) = 1
    )
    GROUP BY ALL
), polls AS MATERIALIZED (
    SELECT power_price_area, delivery AS datetime_begin, s.look AS emitted_at, spot,
           forecasted_delta
    FROM (FROM seen_spot JOIN deliveries USING (power_price_area, delivery)) s
    ASOF JOIN ${load_error_at_looks} e
        ON e.power_grid = s.power_grid AND e.datetime_begin = delivery AND s.look >= e.look
)
SELECT power_price_area, datetime_begin, emitted_at, trade_id, vwap_short, spot, forecasted_delta
FROM ${signals_at_polls}
