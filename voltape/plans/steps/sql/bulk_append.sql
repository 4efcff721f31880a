SELECT revision_id, datetime_begin, datetime_forecast,
       nullif(COLUMNS('^(power_grid|data_provider|value_type)$'), 'None') AS '\1',
       TRY_CAST(fact_value::VARCHAR AS DECIMAL(38, 10)) AS fact_value
FROM load_forecast
