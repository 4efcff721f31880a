SELECT power_price_area, datetime_begin,
       CASE WHEN earlier.trade_id IS NULL THEN 'inserted'
            WHEN later.trade_id IS NULL THEN 'deleted'
            WHEN earlier.trade_id <> later.trade_id
              OR abs(earlier.vwap_short - later.vwap_short) > 1e-9 THEN 'updated'
            ELSE 'kept' END AS change_type,
       earlier.trade_id AS old_trade_id, later.trade_id AS new_trade_id,
       earlier.vwap_short AS old_vwap_short, later.vwap_short AS new_vwap_short
FROM (
    -- The four feeds are shadowed by their punctual rows.
    WITH trades AS (
        FROM main.trades WHERE received_at <= trade_exec_time + INTERVAL 30 SECOND
    ), day_ahead AS (
        FROM main.day_ahead WHERE row_insert_datetime <= datetime_begin + INTERVAL 1 HOUR
    ), load_forecast AS (
        FROM main.load_forecast WHERE row_insert_datetime <= datetime_begin + INTERVAL 1 HOUR
    ), load_actual AS (
        FROM main.load_actual WHERE row_insert_datetime <= datetime_begin + INTERVAL 1 HOUR
    )
    FROM ${momentum_signal}
) earlier
FULL JOIN ${momentum_signal} later USING (power_price_area, datetime_begin)
