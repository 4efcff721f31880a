SELECT DISTINCT ON (power_grid, data_provider, value_type, datetime_begin) * EXCLUDE (side)
FROM ${load_sides}
WHERE side = 'forecast'
ORDER BY row_insert_datetime DESC NULLS FIRST, revision_id DESC
