SELECT power_price_area, count(*) AS n_deliveries,
       if(least(stddev_pop(premium), stddev_pop(forecasted_delta)) > 1e-10,
          corr(premium, forecasted_delta), NULL) AS correlation,
       if(correlation IS NULL, NULL, regr_slope(premium, forecasted_delta)) AS slope,
       count(*) FILTER (forecasted_delta + 300 < -1e-9) AS n_gate_open,
       avg(premium) FILTER (forecasted_delta + 300 < -1e-9) AS premium_gate_open,
       avg(premium) FILTER (forecasted_delta + 300 >= -1e-9) AS premium_gate_closed
FROM ${intraday_price_indices}
JOIN dim_power_price_area USING (power_price_area)
JOIN ${load_forecast_error} USING (power_grid, datetime_begin)
WHERE premium IS NOT NULL AND forecasted_delta IS NOT NULL
GROUP BY power_price_area
