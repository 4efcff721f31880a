-- The keyed rows of the flow batches that equal no latest stored fact.
FROM ${keyed_flow_batches}
ANTI JOIN ${latest_flow_facts} USING (
    datetime_begin, dim_power_price_area_sk_from, dim_power_price_area_sk_to, dim_power_grid_sk,
    dim_data_provider_sk, fact_value
)
