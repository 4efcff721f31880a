-- The result of build_star_warehouse without fact_id, which the table assigns.
WITH known AS (
    SELECT list([dim_name, label]) AS labels FROM dim_labels
), facts AS (
    SELECT 'day_ahead' AS feed, * FROM day_ahead
    UNION ALL BY NAME
    SELECT 'load_forecast' AS feed, *, 'MW' AS value_unit, false AS own_trade FROM load_forecast
    UNION ALL BY NAME
    SELECT 'load_actual' AS feed, *, 'MW' AS value_unit, false AS own_trade FROM load_actual
)
SELECT feed, revision_id, datetime_begin, a.power_price_area, g.power_grid,
       if(['auction', auction] IN labels, auction, NULL) AS auction,
       if(['granularity', granularity] IN labels, granularity, NULL) AS granularity,
       if(['trading_venue', trading_venue] IN labels, trading_venue, NULL) AS trading_venue,
       if(['value_unit', value_unit] IN labels, value_unit, NULL) AS value_unit,
       if(['value_type', value_type] IN labels, value_type, NULL) AS value_type,
       if(['data_provider', data_provider] IN labels, data_provider, NULL) AS data_provider,
       own_trade, block_id, TRY_CAST(fact_value::VARCHAR AS DECIMAL(38, 10)) AS fact_value,
       datetime_forecast, row_insert_datetime
FROM known, facts f
LEFT JOIN dim_power_price_area a ON a.power_price_area = f.power_price_area
LEFT JOIN dim_power_grid g ON g.power_grid = f.power_grid
