WITH RECURSIVE prices AS MATERIALIZED (
    FROM ${hourly_spot_price} WHERE spot IS NOT NULL
), coupled AS MATERIALIZED (
    SELECT a.datetime_begin, a.power_price_area AS member, neighbour_area
    FROM prices a
    JOIN ${neighbouring_areas} USING (power_price_area)
    JOIN prices b ON b.power_price_area = neighbour_area AND b.datetime_begin = a.datetime_begin
    WHERE abs(a.spot - b.spot) < 0.0001
), reached AS (
    SELECT power_price_area, datetime_begin, power_price_area AS member FROM prices
    UNION
    SELECT power_price_area, datetime_begin, neighbour_area
    FROM reached JOIN coupled USING (datetime_begin, member)
)
SELECT power_price_area, datetime_begin, min(member) AS zone_name, count(*) AS zone_size
FROM reached
GROUP BY ALL
