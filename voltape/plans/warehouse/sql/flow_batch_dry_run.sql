SELECT batch_id, n_rows, first_begin, last_begin,
       (SELECT count(*) FROM fact_power_flow
           WHERE datetime_begin BETWEEN first_begin AND last_begin)
           AS n_stored,
       n_unresolved,
       (SELECT count(*) FROM ${changed_flow_batches} c WHERE c.batch_id = ranges.batch_id)
           AS n_appended
FROM (
    SELECT batch_id, count(*) AS n_rows, min(datetime_begin) AS first_begin,
           max(datetime_begin) AS last_begin,
           count(*) FILTER (
               dim_power_price_area_sk_from IS NULL OR dim_power_price_area_sk_to IS NULL
               OR dim_power_grid_sk IS NULL OR dim_data_provider_sk IS NULL
           ) AS n_unresolved
    FROM ${keyed_flow_batches}
    GROUP BY batch_id
) ranges
