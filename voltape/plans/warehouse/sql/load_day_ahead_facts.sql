WITH offered AS MATERIALIZED (
    SELECT revision_id, load_run, k.* EXCLUDE (revision_id)
    FROM (
        SELECT revision_id, load_run
        FROM day_ahead, (VALUES (1), (2)) runs(load_run)
        WHERE load_run = 2 OR row_insert_datetime <= datetime_begin - INTERVAL 6 HOUR
        QUALIFY rank() OVER (
            PARTITION BY load_run, datetime_begin, own_trade, block_id, power_price_area, auction,
                         granularity, trading_venue, value_unit, value_type, data_provider
            ORDER BY row_insert_datetime DESC NULLS FIRST
        ) = 1
    )
    JOIN ${keyed_day_ahead} k USING (revision_id)
)
FROM offered
QUALIFY load_run = min(load_run) OVER (
    PARTITION BY datetime_begin, own_trade, block_id, dim_power_price_area_sk, dim_auction_sk,
                 dim_granularity_sk, dim_trading_venue_sk, dim_value_unit_sk, dim_value_type_sk,
                 dim_data_provider_sk, fact_value
)
