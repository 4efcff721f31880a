SELECT * EXCLUDE (dim_power_price_area_sk, eic_code, power_grid)
FROM ${first_match_per_group}
LEFT JOIN dim_power_price_area USING (power_price_area)
LEFT JOIN ${load_forecast_error} USING (power_grid, datetime_begin)
