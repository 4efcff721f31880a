-- The projected error at each row of load_looks (power_grid, delivery, look), which the including
-- query supplies, from the revisions stamped at or before the look.
WITH seen_winners AS (
    SELECT DISTINCT ON (l.power_grid, delivery, look, side, datetime_begin)
           l.*, side, datetime_begin, fact_value
    FROM load_looks l
    JOIN ${load_sides} r
        ON r.power_grid = l.power_grid AND r.row_insert_datetime <= l.look
       AND r.datetime_begin >= delivery - INTERVAL 26 HOUR
       AND r.datetime_begin < delivery + INTERVAL 1 HOUR
    WHERE data_provider = 'GRID_OPERATOR' AND value_type = 'LOAD_NET'
    ORDER BY row_insert_datetime DESC, revision_id DESC
), seen_hours AS (
    SELECT power_grid, delivery, look, time_bucket(INTERVAL 1 HOUR, datetime_begin) AS seen_hour,
           avg(fact_value) FILTER (side = 'actual') AS metered,
           avg(fact_value) FILTER (side = 'forecast') AS expected,
           100 * (expected - metered) / nullif(metered, 0) AS pct_delta
    FROM seen_winners
    GROUP BY 1, 2, 3, 4
)
SELECT power_grid, delivery AS datetime_begin, look,
       max(expected) FILTER (seen_hour = delivery) AS forecast,
       max(seen_hour) FILTER (pct_delta IS NOT NULL) AS source_hour,
       arg_max(pct_delta, seen_hour) AS pct_delta_filled,
       if(abs(pct_delta_filled + 100) > 1e-9, forecast / (1 + pct_delta_filled / 100), NULL)
           AS estimated_actual,
       forecast - estimated_actual AS forecasted_delta
FROM seen_hours
GROUP BY power_grid, delivery, look
HAVING bool_or(seen_hour = delivery)
