-- The flow batches with keys in place of codes, and 32-bit values.
SELECT batch_id, datetime_begin,
       (SELECT min(dim_power_price_area_sk) FROM dim_power_price_area
        WHERE eic_code = b.dim_power_price_area_sk_from) AS dim_power_price_area_sk_from,
       (SELECT min(dim_power_price_area_sk) FROM dim_power_price_area
        WHERE eic_code = b.dim_power_price_area_sk_to) AS dim_power_price_area_sk_to,
       (SELECT min(g.dim_power_grid_sk) FROM dim_power_grid g
        WHERE eic_code = b.dim_power_grid_sk) AS dim_power_grid_sk,
       (SELECT min(label_sk) FROM dim_labels
        WHERE dim_name = 'data_provider' AND label = b.dim_data_provider_sk)
            AS dim_data_provider_sk,
       if(isfinite(b.fact_value), TRY_CAST(b.fact_value AS FLOAT), NULL) AS fact_value
FROM flow_batches b
