SELECT power_price_area, datetime_begin,
       CASE WHEN h.trade_id IS NULL THEN 'known_only'
            WHEN k.trade_id IS NULL THEN 'hindsight_only'
            WHEN k.trade_id = h.trade_id THEN 'same_trade'
            ELSE 'other_trade' END AS verdict,
       k.trade_id AS known_trade_id, k.vwap_short + 20 AS known_limit_price,
       h.trade_id AS hindsight_trade_id, h.vwap_short + 20 AS hindsight_limit_price
FROM (
    -- Trades and auction results are shadowed by those known before their delivery's deadline.
    WITH trades AS (
        SELECT t.*
        FROM main.trades t JOIN contract_info USING (contract_id)
        WHERE received_at < dlvrystart - INTERVAL 2 HOUR
    ), day_ahead AS (
        FROM main.day_ahead
        WHERE row_insert_datetime < time_bucket(INTERVAL 1 HOUR, datetime_begin) - INTERVAL 2 HOUR
    )
    SELECT DISTINCT ON (power_price_area, datetime_begin) *
    FROM ${tape_indicators}
    JOIN dim_power_price_area USING (power_price_area)
    JOIN ${load_error_as_known} USING (power_grid, datetime_begin)
    WHERE signal AND forecasted_delta + 300 < -1e-9
    ORDER BY seq
) k
FULL JOIN ${momentum_signal} h USING (power_price_area, datetime_begin)
