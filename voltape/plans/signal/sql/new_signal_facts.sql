-- The facts of signals, which the including query supplies, that equal no latest stored fact.
WITH offered AS (
    SELECT datetime_begin, unnest(['price', 'REGULATION_STATE']) AS value_type,
           unnest([vwap_short + 20, 1])::DECIMAL(38, 10) AS fact_value,
           label_keys[['data_provider', 'OWN_DESK']] AS dim_data_provider_sk,
           dim_power_price_area_sk,
           label_keys[['granularity', '60_MIN']] AS dim_granularity_sk,
           label_keys[['strategy', 'MOMENTUM']] AS dim_strategy_sk,
           label_keys[['product_type', 'XBID']] AS dim_product_type_sk,
           label_keys[['signal_type', unnest(['LIMIT_PRICE', 'DIRECTION'])]] AS dim_signal_type_sk,
           label_keys[['direction', 'BUY']] AS dim_direction_sk
    FROM signals LEFT JOIN dim_power_price_area USING (power_price_area),
         (SELECT map_from_entries(list(([dim_name, label], label_sk))) AS label_keys
             FROM dim_labels)
), latest AS (
    FROM fact_signal
    QUALIFY rank() OVER (
        PARTITION BY datetime_begin, value_type, dim_data_provider_sk, dim_power_price_area_sk,
                     dim_granularity_sk, dim_strategy_sk, dim_product_type_sk, dim_signal_type_sk,
                     dim_direction_sk
        ORDER BY row_insert_datetime DESC
    ) = 1
)
FROM offered NATURAL ANTI JOIN latest
