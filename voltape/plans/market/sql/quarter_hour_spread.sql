WITH traded AS (
    SELECT power_price_area, prod, datetime_begin, sum(qt) AS volume,
           sum(price * qt) / sum(qt) AS price
    FROM ${validated_trades}
    GROUP BY ALL
)
SELECT h.power_price_area, h.datetime_begin, h.price AS hour_price, avg(q.price) AS quarters_price,
       hour_price - quarters_price AS spread, min(least(h.volume, q.volume)) AS matched_volume
FROM traded h JOIN traded q USING (power_price_area)
WHERE h.prod = 'XBID_Hour_Power' AND q.prod = 'Quarter_Power'
  AND epoch_us(q.datetime_begin) - epoch_us(h.datetime_begin) IN (0, 9e8, 18e8, 27e8)
GROUP BY 1, 2, 3
HAVING count(*) = 4
