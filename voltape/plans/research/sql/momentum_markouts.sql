WITH marks AS (
    SELECT power_price_area, datetime_begin, trade_exec_time, max(trade_id) AS trade_id,
           arg_max(price, trade_id) AS price
    FROM ${hourly_trades}
    GROUP BY ALL
)
SELECT f.power_price_area, f.datetime_begin, seq, horizon_minutes, f.trade_id,
       if(m.trade_exec_time > f.trade_exec_time, m.trade_id, NULL) AS mark_trade_id,
       if(m.trade_exec_time > f.trade_exec_time, m.price, NULL) AS mark_price,
       mark_price - f.price AS markout
FROM (SELECT *, unnest([5, 15, 60]) AS horizon_minutes FROM ${tape_indicators} WHERE signal) f
ASOF LEFT JOIN marks m
    ON m.power_price_area = f.power_price_area AND m.datetime_begin = f.datetime_begin
   AND f.trade_exec_time + to_minutes(horizon_minutes) >= m.trade_exec_time
