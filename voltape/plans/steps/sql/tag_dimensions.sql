SELECT datetime_begin, value_type, fact_value, power_price_area AS dim_power_price_area_sk,
       if(value_type = 'price', 'LIMIT_PRICE', 'DIRECTION') AS dim_signal_type_sk,
       'OWN_DESK' AS dim_data_provider_sk, '60_MIN' AS dim_granularity_sk,
       'MOMENTUM' AS dim_strategy_sk, 'XBID' AS dim_product_type_sk, 'BUY' AS dim_direction_sk
FROM ${unpivot_measures}
