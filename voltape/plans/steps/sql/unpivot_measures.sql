SELECT power_price_area, datetime_begin, unnest(['price', 'REGULATION_STATE']) AS value_type,
       unnest([vwap_short + 20, 1]) AS fact_value
FROM ${momentum_signal}
