-- The scored signals of each row of settings (variant, short_window, long_window, ema_short_span,
-- ema_long_span, threshold, gate), which the including query supplies.
WITH ticks AS MATERIALIZED ${tape_ticks},
volume_windows AS (SELECT DISTINCT unnest([short_window, long_window]) AS mw FROM settings),
spans AS (SELECT DISTINCT unnest([ema_short_span, ema_long_span]) AS span FROM settings),
buy_orders AS (
    SELECT variant, power_price_area, datetime_begin, arg_min(trade_exec_time, seq) AS signalled_at,
           arg_min(vwaps[short_window], seq) + 20 AS limit_price
    FROM ticks
    JOIN (
        SELECT grp, seq, map_from_entries(list((mw, vwap))) AS vwaps
        FROM ${volume_window_prices}
        GROUP BY ALL
    ) USING (grp, seq)
    JOIN (
        SELECT grp, seq, map_from_entries(list((span, ema))) AS emas
        FROM ${moving_averages}
        GROUP BY ALL
    ) USING (grp, seq)
    JOIN ${hourly_spot_price} USING (power_price_area, datetime_begin)
    JOIN dim_power_price_area USING (power_price_area)
    JOIN ${load_forecast_error} USING (power_grid, datetime_begin)
    JOIN settings ON forecasted_delta - gate < -1e-9
    WHERE vwaps[short_window] - vwaps[long_window] - threshold > 1e-9
      AND vwaps[short_window] - spot > 1e-9 AND emas[ema_short_span] - emas[ema_long_span] > 1e-9
    GROUP BY ALL
)
FROM ${scored_orders}
