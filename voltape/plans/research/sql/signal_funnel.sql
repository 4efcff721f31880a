SELECT power_price_area, datetime_begin, count(seq) AS n_trades,
       count(*) FILTER (signal) AS n_flagged,
       CASE WHEN n_trades = 0 THEN 'no_trades'
            WHEN max(vwap_long) IS NULL THEN 'thin_volume'
            WHEN max(spot) IS NULL THEN 'no_spot'
            WHEN n_flagged = 0 THEN 'no_momentum'
            WHEN forecasted_delta IS NULL THEN 'no_load_error'
            WHEN forecasted_delta + 300 >= -1e-9 THEN 'gate_closed'
            ELSE 'signal' END AS stage
FROM (
    SELECT DISTINCT power_price_area, dlvrystart AS datetime_begin
    FROM contract_info
    WHERE prod = 'XBID_Hour_Power' AND power_price_area IS NOT NULL AND dlvrystart IS NOT NULL
)
LEFT JOIN ${tape_indicators} USING (power_price_area, datetime_begin)
LEFT JOIN dim_power_price_area USING (power_price_area)
LEFT JOIN ${load_forecast_error} USING (power_grid, datetime_begin)
GROUP BY power_price_area, datetime_begin, forecasted_delta
