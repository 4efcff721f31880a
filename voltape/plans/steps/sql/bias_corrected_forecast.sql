SELECT power_grid, datetime_begin, forecast, estimated_actual, forecasted_delta,
       pct_delta IS NULL AND pct_delta_filled IS NOT NULL AS is_carried
FROM ${load_forecast_error}
