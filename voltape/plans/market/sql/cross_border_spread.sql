WITH quotes AS (
    SELECT power_price_area, datetime_begin, trade_exec_time, arg_max(price, trade_id) AS price
    FROM ${hourly_trades}
    GROUP BY ALL
)
SELECT t.power_price_area, neighbour_area, t.datetime_begin, count(*) AS n_trades,
       sum((t.price - q.price) * qt) / sum(qt) AS mean_spread,
       max(abs(t.price - q.price)) AS max_abs_spread
FROM (FROM ${hourly_trades} JOIN ${neighbouring_areas} USING (power_price_area)) t
ASOF JOIN quotes q
    ON q.power_price_area = neighbour_area AND q.datetime_begin = t.datetime_begin
   AND t.trade_exec_time >= q.trade_exec_time
WHERE q.trade_exec_time >= t.trade_exec_time - INTERVAL 15 MINUTE
GROUP BY ALL
