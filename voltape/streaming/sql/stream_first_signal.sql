-- Only a poll that sees a new trade can differ from the one before.
WITH polls AS (
    SELECT DISTINCT power_price_area, datetime_begin, first_seen AS emitted_at, spot,
           forecasted_delta
    FROM ${tape_with_polls}
    JOIN ${hourly_spot_price} USING (power_price_area, datetime_begin)
    JOIN dim_power_price_area USING (power_price_area)
    JOIN ${load_forecast_error} USING (power_grid, datetime_begin)
)
FROM ${signals_at_polls}
