SELECT datetime_begin, sender.power_price_area AS from_area, receiver.power_price_area AS to_area,
       if(isfinite(fact_value), fact_value::DOUBLE, NULL) AS mw, fact_id, row_insert_datetime
FROM fact_power_flow
JOIN dim_power_price_area sender ON sender.dim_power_price_area_sk = dim_power_price_area_sk_from
JOIN dim_power_price_area receiver ON receiver.dim_power_price_area_sk = dim_power_price_area_sk_to
WHERE datetime_begin IS NOT NULL AND dim_power_price_area_sk_from <> dim_power_price_area_sk_to
QUALIFY row_number() OVER (
    PARTITION BY datetime_begin, from_area, to_area ORDER BY row_insert_datetime DESC, fact_id DESC
) = 1
