SELECT power_price_area, datetime_begin, vwap_short + 20 AS price, 1 AS "REGULATION_STATE"
FROM ${momentum_signal}
