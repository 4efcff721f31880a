-- The revisions of both load tables that name their series and period.
SELECT revision_id, power_grid, data_provider, value_type, datetime_begin, row_insert_datetime,
       if(isfinite(fact_value), fact_value, NULL) AS fact_value, side
FROM (
    SELECT *, 'forecast' AS side FROM load_forecast
    UNION ALL BY NAME
    SELECT *, 'actual' AS side FROM load_actual
)
WHERE power_grid IS NOT NULL AND data_provider IS NOT NULL AND value_type IS NOT NULL
  AND datetime_begin IS NOT NULL
