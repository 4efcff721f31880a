SELECT power_price_area, datetime_begin, forecasted_delta
FROM ${load_forecast_error} JOIN dim_power_price_area USING (power_grid)
WHERE forecasted_delta + 300 < -1e-9
