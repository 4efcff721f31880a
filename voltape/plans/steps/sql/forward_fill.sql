SELECT *, last_value(pct_delta IGNORE NULLS) OVER so_far AS pct_delta_filled
FROM ${forecast_pct_error}
WINDOW so_far AS (PARTITION BY power_grid, data_provider, value_type ORDER BY datetime_begin)
