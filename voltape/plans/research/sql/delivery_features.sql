SELECT power_price_area, datetime_begin, seq AS n_trades, vwap_short,
       vwap_short - vwap_long AS vwap_gap, ema_short - ema_long AS ema_gap,
       vwap_short - spot AS spot_gap, forecasted_delta AS known_delta,
       closing_price, closing_price - vwap_short AS price_move
FROM (SELECT DISTINCT ON (power_price_area, datetime_begin) *
    FROM ${tape_indicators} ORDER BY seq DESC)
LEFT JOIN dim_power_price_area USING (power_price_area)
LEFT JOIN ${load_error_as_known} USING (power_grid, datetime_begin)
LEFT JOIN (
    SELECT power_price_area, datetime_begin, sum(price * qt) / sum(qt) AS closing_price
    FROM ${hourly_trades}
    WHERE lead_us >= 0 AND lead_us < 72e8
    GROUP BY ALL
) USING (power_price_area, datetime_begin)
