SELECT revision_id, datetime_begin,
       if(isfinite(fact_value), TRY_CAST(fact_value AS FLOAT), NULL) AS fact_value,
       row_insert_datetime, power_price_area AS dim_power_price_area_sk, auction AS dim_auction_sk,
       granularity AS dim_granularity_sk, trading_venue AS dim_trading_venue_sk,
       value_unit AS dim_value_unit_sk, value_type AS dim_value_type_sk,
       data_provider AS dim_data_provider_sk, own_trade, block_id::DECIMAL(38, 10) AS block_id
FROM day_ahead
