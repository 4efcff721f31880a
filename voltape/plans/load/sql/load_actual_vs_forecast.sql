WITH winners AS (
    SELECT DISTINCT ON (side, power_grid, data_provider, value_type, datetime_begin) *
    FROM ${load_sides}
    ORDER BY row_insert_datetime DESC NULLS FIRST, revision_id DESC
)
SELECT power_grid, data_provider, value_type, datetime_begin,
       a.fact_value AS actual, f.fact_value AS forecast,
       a.revision_id AS actual_revision_id, f.revision_id AS forecast_revision_id
FROM (FROM winners WHERE side = 'actual') a
FULL JOIN (FROM winners WHERE side = 'forecast') f
    USING (power_grid, data_provider, value_type, datetime_begin)
