WITH load_looks AS (
    SELECT DISTINCT power_grid, time_bucket(INTERVAL 1 HOUR, datetime_begin) AS delivery,
           delivery - INTERVAL 2 HOUR - INTERVAL 1 MICROSECOND AS look
    FROM ${load_sides}
)
SELECT * EXCLUDE (look) FROM ${load_error_at_looks}
