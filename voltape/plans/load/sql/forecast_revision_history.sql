SELECT revision_id, power_grid, data_provider, value_type, datetime_begin,
       row_number() OVER history AS version,
       row_insert_datetime AS valid_from,
       lead(row_insert_datetime) OVER history AS valid_to,
       fact_value,
       fact_value - lag(fact_value) OVER history AS value_change
FROM (
    SELECT DISTINCT ON (power_grid, data_provider, value_type, datetime_begin,
           row_insert_datetime) *
    FROM ${load_sides}
    WHERE side = 'forecast' AND row_insert_datetime IS NOT NULL
    ORDER BY revision_id DESC
)
WINDOW history AS (
    PARTITION BY power_grid, data_provider, value_type, datetime_begin ORDER BY row_insert_datetime
)
