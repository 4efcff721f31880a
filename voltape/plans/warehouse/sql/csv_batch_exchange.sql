SELECT batch_id, datetime_begin, nullif(COLUMNS('^dim_.*'), 'None') AS '\0',
       if(isfinite(fact_value), fact_value, NULL) AS fact_value
FROM flow_batches
