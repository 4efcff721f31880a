SELECT power_grid, data_provider, value_type,
       time_bucket(INTERVAL 1 HOUR, datetime_begin) AS datetime_begin,
       avg(actual) AS actual, avg(forecast) AS forecast
FROM ${load_actual_vs_forecast}
GROUP BY 1, 2, 3, 4
