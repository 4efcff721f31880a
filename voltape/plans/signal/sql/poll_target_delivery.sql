-- The four feeds are shadowed by what the poll sees of them.
WITH poll AS (
    SELECT TIMESTAMPTZ '2025-10-26 14:50:00+00' AS polled_at, polled_at - INTERVAL 24 HOUR AS cutoff
), trades AS (
    SELECT t.* FROM main.trades t, poll WHERE received_at <= polled_at
), contract_info AS (
    FROM main.contract_info WHERE dlvrystart = TIMESTAMPTZ '2025-10-26 17:00:00+00'
), day_ahead AS (
    SELECT t.* FROM main.day_ahead t, poll
    WHERE row_insert_datetime <= polled_at AND datetime_begin >= cutoff
), load_forecast AS (
    SELECT t.* FROM main.load_forecast t, poll
    WHERE row_insert_datetime <= polled_at AND datetime_begin >= cutoff
), load_actual AS (
    SELECT t.* FROM main.load_actual t, poll
    WHERE row_insert_datetime <= polled_at AND datetime_begin >= cutoff
)
SELECT power_price_area, datetime_begin, datetime_begin - INTERVAL 2 HOUR AS deadline, n_trades,
       p.spot, e.forecasted_delta, trade_id, vwap_short
FROM (SELECT power_price_area, datetime_begin, count(*) AS n_trades FROM ${tape_rows} GROUP BY ALL)
LEFT JOIN ${hourly_spot_price} p USING (power_price_area, datetime_begin)
LEFT JOIN dim_power_price_area USING (power_price_area)
LEFT JOIN ${load_forecast_error} e USING (power_grid, datetime_begin)
LEFT JOIN ${momentum_signal} USING (power_price_area, datetime_begin)
