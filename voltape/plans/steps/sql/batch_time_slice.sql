SELECT f.*
FROM fact_power_flow f, (
    SELECT min(datetime_begin) AS first_begin, max(datetime_begin) AS last_begin,
           bool_or(datetime_begin IS NULL) AS has_nulls
    FROM flow_batches
)
WHERE datetime_begin BETWEEN first_begin AND last_begin OR (has_nulls AND datetime_begin IS NULL)
