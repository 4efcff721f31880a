SELECT *, sum(volume) OVER (product ORDER BY lead_minutes DESC) / sum(volume) OVER product
              AS cumulative_share
FROM (
    SELECT power_price_area, prod,
           15 * floor((epoch_us(datetime_begin) - epoch_us(trade_exec_time)) / 9e8)::BIGINT
               AS lead_minutes,
           count(*) AS n_trades, count(DISTINCT datetime_begin) AS n_deliveries, sum(qt) AS volume
    FROM ${validated_trades}
    GROUP BY ALL
)
WINDOW product AS (PARTITION BY power_price_area, prod)
