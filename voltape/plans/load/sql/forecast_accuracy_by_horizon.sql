WITH issues AS (
    SELECT DISTINCT ON (power_grid, data_provider, datetime_begin, datetime_forecast) *
    FROM load_forecast
    WHERE value_type = 'LOAD_NET' AND data_provider IS NOT NULL AND datetime_forecast IS NOT NULL
    ORDER BY row_insert_datetime DESC NULLS FIRST, revision_id DESC
)
SELECT power_grid, issues.data_provider,
       floor((epoch_us(datetime_begin) - epoch_us(datetime_forecast)) / 36e8)::BIGINT
           AS horizon_hours,
       count(*) AS n_forecasts,
       avg(fact_value - actual) AS bias,
       avg(abs(fact_value - actual)) AS mae,
       sqrt(avg(pow(fact_value - actual, 2))) AS rmse,
       avg(100 * abs(fact_value - actual) / actual) AS mape
FROM issues JOIN ${load_actual_vs_forecast} truth USING (power_grid, value_type, datetime_begin)
WHERE truth.data_provider = 'GRID_OPERATOR' AND actual > 0 AND isfinite(fact_value)
GROUP BY ALL
