-- The outcome of each row of buy_orders (variant, power_price_area, datetime_begin, signalled_at,
-- limit_price), which the including query supplies.
SELECT variant, power_price_area, datetime_begin, limit_price,
       first(trade_id ORDER BY trade_exec_time, trade_id) FILTER (enters) AS entry_trade_id,
       first(price ORDER BY trade_exec_time, trade_id) FILTER (enters) AS entry_price,
       sum(price * qt) FILTER (exits) / sum(qt) FILTER (exits) AS exit_price,
       exit_price - entry_price AS profit
FROM (
    SELECT *,
           trade_exec_time > signalled_at AND lead_us >= 36e8 AND price - limit_price <= 1e-9
               AS enters,
           lead_us >= 0 AND lead_us < 36e8 AS exits
    FROM buy_orders LEFT JOIN ${hourly_trades} USING (power_price_area, datetime_begin)
)
GROUP BY 1, 2, 3, 4
