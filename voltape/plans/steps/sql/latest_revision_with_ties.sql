FROM ${select_series}
QUALIFY rank() OVER (
    PARTITION BY power_price_area, datetime_begin ORDER BY row_insert_datetime DESC NULLS FIRST
) = 1
