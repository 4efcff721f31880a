-- Every poll is evaluated from scratch, unless it sees just what the one before it saw.
WITH contract_info AS (
    FROM main.contract_info WHERE dlvrystart = TIMESTAMPTZ '2025-10-26 17:00:00+00'
), schedule AS MATERIALIZED (
    SELECT TIMESTAMPTZ '2025-10-26 17:00:00+00' AS delivery,
           TIMESTAMPTZ '2025-10-26 13:10:00+00' + to_seconds(30 * nth) AS look
    FROM range(220) AS numbers (nth)
), seen_spot AS (
    SELECT power_price_area, delivery, look, avg(fact_value) FILTER (isfinite(fact_value)) AS spot
    FROM (
        FROM schedule JOIN day_ahead ON time_bucket(INTERVAL 1 HOUR, datetime_begin) = delivery
        WHERE auction = 'DA' AND granularity = '15_MIN' AND trading_venue = 'MAIN_EXCHANGE'
          AND value_unit = 'EUR/MWh' AND value_type = 'price' AND data_provider = 'PUBLIC_FEED'
          AND NOT own_trade AND row_insert_datetime <= look
        QUALIFY rank() OVER (
            PARTITION BY power_price_area, datetime_begin, look ORDER BY row_insert_datetime DESC
        ) = 1
    )
    GROUP BY ALL
), seen_load AS (
    SELECT DISTINCT ON (power_grid, look, side, datetime_begin) *
    FROM schedule JOIN ${load_sides}
        ON row_insert_datetime <= look AND datetime_begin >= look - INTERVAL 24 HOUR
    WHERE data_provider = 'GRID_OPERATOR' AND value_type = 'LOAD_NET'
      AND datetime_begin < delivery + INTERVAL 1 HOUR
    ORDER BY row_insert_datetime DESC, revision_id DESC
), seen_hours AS (
    SELECT power_grid, delivery, look, time_bucket(INTERVAL 1 HOUR, datetime_begin) AS seen_hour,
           avg(fact_value) FILTER (side = 'actual') AS metered,
           avg(fact_value) FILTER (side = 'forecast') AS expected,
           100 * (expected - metered) / nullif(metered, 0) AS pct_delta
    FROM seen_load
    GROUP BY 1, 2, 3, 4
), seen_errors AS (
    SELECT power_grid, look, max(expected) FILTER (seen_hour = delivery) AS forecast,
           arg_max(pct_delta, seen_hour) AS carried,
           forecast - if(abs(carried + 100) > 1e-9, forecast / (1 + carried / 100), NULL)
               AS forecasted_delta
    FROM seen_hours
    GROUP BY power_grid, look
), arrivals AS MATERIALIZED (
    SELECT DISTINCT power_price_area, datetime_begin, first_seen AS look FROM ${tape_with_polls}
), polls AS MATERIALIZED (
    SELECT power_price_area, delivery AS datetime_begin, look AS emitted_at, spot, forecasted_delta
    FROM seen_spot
    JOIN dim_power_price_area USING (power_price_area)
    LEFT JOIN seen_errors USING (power_grid, look)
    LEFT JOIN arrivals USING (power_price_area, look)
    QUALIFY arrivals.datetime_begin IS NOT NULL OR [spot, forecasted_delta] IS DISTINCT FROM
        lag([spot, forecasted_delta]) OVER (PARTITION BY power_price_area ORDER BY look)
), signals AS MATERIALIZED ${signals_at_polls}, appended AS (
    SELECT power_price_area, count(*) AS n_facts
    FROM ${new_signal_facts} JOIN dim_power_price_area USING (dim_power_price_area_sk)
    GROUP BY ALL
)
SELECT power_price_area, datetime_begin, if(emitted_at IS NULL, 'expired', 'signal') AS outcome,
       coalesce(emitted_at, datetime_begin - INTERVAL 2 HOUR) AS closed_at, trade_id,
       vwap_short + 20 AS limit_price, coalesce(n_facts, 0) AS n_appended
FROM (SELECT DISTINCT power_price_area, datetime_begin FROM arrivals)
LEFT JOIN signals USING (power_price_area, datetime_begin)
LEFT JOIN appended USING (power_price_area)
