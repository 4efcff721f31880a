SELECT power_grid, covered + INTERVAL 15 MINUTE AS gap_start,
       lead(covered) OVER (PARTITION BY power_grid ORDER BY covered) AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) // 900000000 AS n_missing
FROM (
    SELECT DISTINCT power_grid, time_bucket(INTERVAL 15 MINUTE, datetime_begin) AS covered
    FROM load_actual
    WHERE data_provider = 'GRID_OPERATOR' AND value_type = 'LOAD_NET' AND isfinite(fact_value)
      AND power_grid IS NOT NULL AND datetime_begin IS NOT NULL
)
QUALIFY n_missing > 0
