WITH cleaned AS (
    SELECT * REPLACE (if(isfinite(fact_value), fact_value, NULL) AS fact_value),
           [epoch_us(datetime_begin), dim_power_price_area_sk_from, dim_power_price_area_sk_to,
            dim_power_grid_sk, dim_data_provider_sk] AS fact
    FROM fact_power_flow
), telling AS (
    SELECT fact, row_insert_datetime, list_sort(list(DISTINCT fact_value)) AS held
    FROM cleaned
    GROUP BY 1, 2
    QUALIFY held IS DISTINCT FROM lag(held) OVER (PARTITION BY fact ORDER BY row_insert_datetime)
)
SELECT * EXCLUDE (fact, held)
FROM cleaned LEFT JOIN telling USING (fact, row_insert_datetime)
QUALIFY list_count(fact) < 5 OR (
    held IS NOT NULL
    AND fact_id = min(fact_id) OVER (PARTITION BY fact, row_insert_datetime, fact_value)
)
