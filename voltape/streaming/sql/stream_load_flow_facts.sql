-- The latest stored facts take the first turn, which has no batch id.
WITH offers AS MATERIALIZED (
    SELECT batch_id, datetime_begin, dim_power_price_area_sk_from, dim_power_price_area_sk_to,
           dim_power_grid_sk, dim_data_provider_sk, fact_value,
           [epoch_us(datetime_begin), dim_power_price_area_sk_from, dim_power_price_area_sk_to,
            dim_power_grid_sk, dim_data_provider_sk] AS fact,
           batch_id AS turn
    FROM (FROM ${keyed_flow_batches} UNION ALL BY NAME FROM ${latest_flow_facts})
)
FROM ${values_stored_in_turn}
WHERE batch_id IS NOT NULL
