WITH load_hours AS (
    SELECT *, 100 * (forecast - actual) / nullif(actual, 0) AS pct_delta
    FROM (
        SELECT power_grid, time_bucket(INTERVAL 1 HOUR, datetime_begin) AS datetime_begin,
               avg(actual) AS actual, avg(forecast) AS forecast
        FROM ${load_actual_vs_forecast}
        WHERE data_provider = 'GRID_OPERATOR' AND value_type = 'LOAD_NET'
        GROUP BY 1, 2
    )
)
SELECT h.*, measured.pct_delta AS pct_delta_filled,
       if(abs(pct_delta_filled + 100) > 1e-9, h.forecast / (1 + pct_delta_filled / 100), NULL)
           AS estimated_actual,
       h.forecast - estimated_actual AS forecasted_delta
FROM load_hours h
ASOF LEFT JOIN (FROM load_hours WHERE pct_delta IS NOT NULL) measured
    ON h.power_grid = measured.power_grid AND h.datetime_begin >= measured.datetime_begin
