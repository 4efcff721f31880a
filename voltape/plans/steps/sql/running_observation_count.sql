SELECT *, count(pct_delta) OVER so_far AS n_measured
FROM ${forecast_pct_error}
WINDOW so_far AS (PARTITION BY power_grid, data_provider, value_type ORDER BY datetime_begin)
