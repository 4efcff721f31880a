WITH offers AS MATERIALIZED (
    SELECT revision_id, datetime_begin, dim_power_grid_sk, p.label_sk AS dim_data_provider_sk,
           v.label_sk AS dim_value_type_sk,
           TRY_CAST(f.fact_value::VARCHAR AS DECIMAL(38, 10)) AS fact_value,
           datetime_forecast, row_insert_datetime,
           [epoch_us(datetime_begin), dim_power_grid_sk, p.label_sk, v.label_sk] AS fact,
           row_insert_datetime AS turn
    FROM load_forecast f
    LEFT JOIN dim_power_grid USING (power_grid)
    LEFT JOIN dim_labels p ON p.dim_name = 'data_provider' AND p.label = data_provider
    LEFT JOIN dim_labels v ON v.dim_name = 'value_type' AND v.label = value_type
    WHERE row_insert_datetime IS NOT NULL
)
FROM ${values_stored_in_turn}
