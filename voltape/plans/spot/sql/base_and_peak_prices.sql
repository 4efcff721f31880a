WITH local_hours AS (
    SELECT power_price_area, spot, timezone('Europe/Copenhagen', datetime_begin) AS clock,
           clock::DATE AS local_date,
           hour(clock) BETWEEN 8 AND 19 AND isodow(clock) <= 5 AS is_peak
    FROM ${hourly_spot_price}
    WHERE spot IS NOT NULL
)
SELECT power_price_area, local_date, count(*) AS n_hours,
       ((epoch(timezone('Europe/Copenhagen', (local_date + 1)::TIMESTAMP))
         - epoch(timezone('Europe/Copenhagen', local_date::TIMESTAMP))) / 3600)::INT
             AS hours_in_day,
       avg(spot) AS base_price,
       avg(spot) FILTER (is_peak) AS peak_price,
       avg(spot) FILTER (NOT is_peak) AS offpeak_price,
       count(*) FILTER (spot < -1e-9) AS n_negative
FROM local_hours
GROUP BY power_price_area, local_date
