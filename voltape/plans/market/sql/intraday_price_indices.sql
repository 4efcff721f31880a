SELECT power_price_area, datetime_begin, sum(qt) AS volume,
       sum(price * qt) / sum(qt) AS index_full,
       sum(price * qt) FILTER (lead_us <= 108e8) / sum(qt) FILTER (lead_us <= 108e8) AS index_3h,
       sum(price * qt) FILTER (lead_us <= 36e8) / sum(qt) FILTER (lead_us <= 36e8) AS index_1h,
       sqrt(coalesce(sum(step * step), 0)) AS volatility,
       spot, index_full - spot AS premium
FROM (
    SELECT *, price - lag(price) OVER (
               PARTITION BY power_price_area, datetime_begin ORDER BY trade_exec_time, trade_id
           ) AS step
    FROM ${hourly_trades}
    WHERE lead_us >= 0
)
LEFT JOIN ${hourly_spot_price} USING (power_price_area, datetime_begin)
GROUP BY power_price_area, datetime_begin, spot
