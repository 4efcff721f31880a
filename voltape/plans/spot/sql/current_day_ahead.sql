SELECT revision_id, power_price_area, datetime_begin,
       if(isfinite(fact_value), fact_value, NULL) AS fact_value, row_insert_datetime,
       count(*) OVER (period ORDER BY row_insert_datetime DESC NULLS FIRST) AS n_tied,
       count(*) OVER period AS n_revisions
FROM day_ahead
WINDOW period AS (
    PARTITION BY power_price_area, auction, granularity, trading_venue, value_unit, value_type,
                 data_provider, own_trade, block_id, datetime_begin
)
QUALIFY rank() OVER (period ORDER BY row_insert_datetime DESC NULLS FIRST) = 1
