SELECT DISTINCT ON (power_price_area, datetime_begin)
       power_price_area, datetime_begin, seq AS n_trades, trade_id, trade_exec_time,
       vwap_short, vwap_long, ema_short, ema_long
FROM ${tape_indicators}
ORDER BY seq DESC
