WITH named AS (
    SELECT power_price_area, datetime_begin, s.label AS strategy, d.label AS direction,
           p.label AS product_type, g.label AS granularity, v.label AS data_provider,
           value_type, fact_value, row_insert_datetime, fact_id
    FROM fact_signal
    JOIN dim_power_price_area USING (dim_power_price_area_sk)
    JOIN dim_labels s ON s.label_sk = dim_strategy_sk AND s.dim_name = 'strategy'
    JOIN dim_labels d ON d.label_sk = dim_direction_sk AND d.dim_name = 'direction'
    JOIN dim_labels p ON p.label_sk = dim_product_type_sk AND p.dim_name = 'product_type'
    JOIN dim_labels g ON g.label_sk = dim_granularity_sk AND g.dim_name = 'granularity'
    JOIN dim_labels v ON v.label_sk = dim_data_provider_sk AND v.dim_name = 'data_provider'
    WHERE datetime_begin IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY power_price_area, datetime_begin, strategy, direction, product_type,
                     granularity, data_provider, value_type
        ORDER BY row_insert_datetime DESC, fact_id DESC
    ) = 1
)
SELECT power_price_area, datetime_begin, strategy, direction, product_type, granularity,
       data_provider, limits.fact_value AS limit_price, flags.fact_value AS regulation_state,
       limits.row_insert_datetime AS published_at, limits.fact_id AS price_fact_id
FROM (FROM named WHERE value_type = 'price') limits
FULL JOIN (FROM named WHERE value_type = 'REGULATION_STATE') flags USING (
    power_price_area, datetime_begin, strategy, direction, product_type, granularity, data_provider
)
