-- The stored flow facts that are tied for their identity's newest insert time.
FROM fact_power_flow
QUALIFY rank() OVER (
    PARTITION BY datetime_begin, dim_power_price_area_sk_from, dim_power_price_area_sk_to,
                 dim_power_grid_sk, dim_data_provider_sk
    ORDER BY row_insert_datetime DESC
) = 1
