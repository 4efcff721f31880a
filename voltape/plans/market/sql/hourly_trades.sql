-- The valid trades of the hourly product, with the microseconds from execution to delivery.
SELECT *, epoch_us(datetime_begin) - epoch_us(trade_exec_time) AS lead_us
FROM ${validated_trades}
WHERE prod = 'XBID_Hour_Power'
