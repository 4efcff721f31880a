-- The mean and number of the current day-ahead prices of each area and hour.
SELECT power_price_area, time_bucket(INTERVAL 1 HOUR, datetime_begin) AS datetime_begin,
       avg(fact_value) FILTER (isfinite(fact_value)) AS spot,
       count(*) FILTER (isfinite(fact_value)) AS n_values
FROM (
    FROM day_ahead
    WHERE auction = 'DA' AND granularity = '15_MIN' AND trading_venue = 'MAIN_EXCHANGE'
      AND value_unit = 'EUR/MWh' AND value_type = 'price' AND data_provider = 'PUBLIC_FEED'
      AND NOT own_trade AND power_price_area IS NOT NULL AND datetime_begin IS NOT NULL
    QUALIFY coalesce(row_insert_datetime, 'infinity') = max(
        coalesce(row_insert_datetime, 'infinity')
    ) OVER (PARTITION BY power_price_area, datetime_begin)
)
GROUP BY 1, 2
