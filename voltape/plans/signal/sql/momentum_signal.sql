SELECT power_price_area, datetime_begin, trade_id, trade_exec_time, 'XBID_Hour_Power' AS prod,
       price, qt, vwap_short, vwap_long, ema_short, ema_long, spot, signal,
       actual, forecast, pct_delta, pct_delta_filled, estimated_actual, forecasted_delta
FROM (
    SELECT DISTINCT ON (power_price_area, datetime_begin) *
    FROM ${tape_indicators}
    WHERE signal
    ORDER BY seq
)
JOIN dim_power_price_area USING (power_price_area)
JOIN ${load_forecast_error} USING (power_grid, datetime_begin)
WHERE forecasted_delta + 300 < -1e-9
