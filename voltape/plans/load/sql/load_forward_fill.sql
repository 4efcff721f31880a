SELECT power_grid, data_provider, value_type, datetime_begin, actual,
       count(actual) OVER so_far AS observation_count,
       last_value(actual IGNORE NULLS) OVER so_far AS actual_filled,
       (epoch_us(datetime_begin)
        - epoch_us(max(datetime_begin) FILTER (actual IS NOT NULL) OVER so_far)) / 6e7
            AS age_minutes
FROM ${load_actual_vs_forecast}
WINDOW so_far AS (PARTITION BY power_grid, data_provider, value_type ORDER BY datetime_begin)
