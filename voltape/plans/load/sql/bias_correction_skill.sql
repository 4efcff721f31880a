SELECT power_grid, count(*) AS n_hours,
       avg(abs(k.forecast - actual)) AS raw_mae,
       avg(abs(k.estimated_actual - actual)) AS corrected_mae,
       count(*) FILTER (k.forecasted_delta < -300.000000001) AS n_gate_open,
       count(*) FILTER (k.forecast - actual < -300.000000001) AS n_under_forecast,
       count(*) FILTER (greatest(k.forecasted_delta, k.forecast - actual) < -300.000000001)
           AS n_hits
FROM ${load_error_as_known} k JOIN ${load_forecast_error} USING (power_grid, datetime_begin)
WHERE k.estimated_actual IS NOT NULL AND actual > 0
GROUP BY power_grid
