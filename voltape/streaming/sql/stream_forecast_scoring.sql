SELECT f.revision_id AS forecast_revision_id, a.revision_id AS actual_revision_id,
       power_grid, datetime_begin, f.fact_value - a.fact_value AS error_mw,
       100 * error_mw / nullif(a.fact_value, 0) AS pct_delta
FROM load_forecast f JOIN load_actual a USING (power_grid, data_provider, value_type,
    datetime_begin)
WHERE isfinite(f.fact_value) AND isfinite(a.fact_value)
  AND a.row_insert_datetime BETWEEN f.row_insert_datetime
      AND f.row_insert_datetime + INTERVAL 48 HOUR
