-- The tape with a number for each delivery.
SELECT *, dense_rank() OVER (ORDER BY power_price_area, datetime_begin) AS grp FROM ${tape_rows}
