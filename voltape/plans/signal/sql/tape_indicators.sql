WITH ticks AS MATERIALIZED ${tape_ticks}
SELECT power_price_area, datetime_begin, seq, trade_id, trade_exec_time,
       px / 100 AS price, qty / 1000 AS qt, vwap_short, vwap_long, ema_short, ema_long, spot,
       coalesce(
           vwap_short - vwap_long - 5 > 1e-9 AND vwap_short - spot > 1e-9
           AND ema_short - ema_long > 1e-9,
           false
       ) AS signal
FROM ${ticks_with_indicators}
LEFT JOIN ${hourly_spot_price} USING (power_price_area, datetime_begin)
