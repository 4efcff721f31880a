SELECT power_price_area, datetime_begin, row_insert_datetime,
       if(isfinite(fact_value), fact_value, NULL) AS fact_value
FROM day_ahead
WHERE auction = 'DA' AND granularity = '15_MIN' AND trading_venue = 'MAIN_EXCHANGE'
  AND value_unit = 'EUR/MWh' AND value_type = 'price' AND data_provider = 'PUBLIC_FEED'
  AND NOT own_trade AND power_price_area IS NOT NULL AND datetime_begin IS NOT NULL
