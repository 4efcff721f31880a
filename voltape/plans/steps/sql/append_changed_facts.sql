WITH offered AS MATERIALIZED (
    SELECT run, datetime_begin, dim_power_grid_sk, p.label_sk AS dim_data_provider_sk,
           v.label_sk AS dim_value_type_sk,
           if(isfinite(fact_value), TRY_CAST(fact_value AS FLOAT), NULL) AS fact_value
    FROM (
        SELECT DISTINCT ON (run, power_grid, data_provider, value_type, datetime_begin) *
        FROM load_actual, (VALUES (1), (2)) runs(run)
        WHERE run = 2 OR row_insert_datetime <= datetime_begin + INTERVAL 1 HOUR
        ORDER BY row_insert_datetime DESC NULLS FIRST, revision_id DESC
    )
    LEFT JOIN dim_power_grid USING (power_grid)
    LEFT JOIN dim_labels p ON p.dim_name = 'data_provider' AND p.label = data_provider
    LEFT JOIN dim_labels v ON v.dim_name = 'value_type' AND v.label = value_type
), first_run AS (
    SELECT * EXCLUDE (run) FROM offered WHERE run = 1
)
FROM first_run
UNION ALL
FROM (SELECT * EXCLUDE (run) FROM offered WHERE run = 2) NATURAL ANTI JOIN first_run
