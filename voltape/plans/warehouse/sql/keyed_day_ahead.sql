-- The auction results with keys in place of labels, typed as they are stored.
SELECT revision_id, datetime_begin, dim_power_price_area_sk,
       label_keys[['auction', auction]] AS dim_auction_sk,
       label_keys[['granularity', granularity]] AS dim_granularity_sk,
       label_keys[['trading_venue', trading_venue]] AS dim_trading_venue_sk,
       label_keys[['value_unit', value_unit]] AS dim_value_unit_sk,
       label_keys[['value_type', value_type]] AS dim_value_type_sk,
       label_keys[['data_provider', data_provider]] AS dim_data_provider_sk,
       own_trade, block_id::DECIMAL(38, 10) AS block_id,
       if(isfinite(fact_value), TRY_CAST(fact_value AS FLOAT), NULL) AS fact_value
FROM day_ahead LEFT JOIN dim_power_price_area USING (power_price_area),
     (SELECT map_from_entries(list(([dim_name, label], label_sk))) AS label_keys FROM dim_labels)
