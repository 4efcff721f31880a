WITH buy_orders AS (
    SELECT 0 AS variant, power_price_area, datetime_begin, trade_exec_time AS signalled_at,
           vwap_short + 20 AS limit_price
    FROM ${momentum_signal}
)
SELECT * EXCLUDE (variant) FROM ${scored_orders}
