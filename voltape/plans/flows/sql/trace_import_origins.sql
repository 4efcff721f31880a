-- Shares are summed over paths of growing length, until what is left can't change a double.
WITH RECURSIVE netted AS MATERIALIZED (
    SELECT datetime_begin, area, neighbour, coalesce(sum(outflow), 0) AS outflow
    FROM (
        SELECT datetime_begin, unnest([from_area, to_area]) AS area,
               unnest([to_area, from_area]) AS neighbour, unnest([mw, -mw]) AS outflow
        FROM ${upsert_current_flows}
    )
    GROUP BY ALL
), balances AS MATERIALIZED (
    SELECT datetime_begin, area, greatest(sum(outflow), 0) AS supply,
           greatest(-sum(outflow), 0) AS demand, supply + sum(greatest(-outflow, 0)) AS throughput
    FROM netted
    GROUP BY datetime_begin, area
), paths AS (
    SELECT datetime_begin, area, area AS origin_area, supply / throughput AS fraction
    FROM balances
    WHERE supply > 0
    UNION ALL
    SELECT p.datetime_begin, b.area, origin_area, sum(fraction * outflow / throughput) AS carried
    FROM paths p
    JOIN netted n ON n.datetime_begin = p.datetime_begin AND n.area = p.area AND outflow > 0
    JOIN balances b ON b.datetime_begin = p.datetime_begin AND b.area = neighbour
    GROUP BY 1, 2, 3
    HAVING carried > 1e-18
)
SELECT area AS power_price_area, datetime_begin, origin_area, sum(fraction * demand) AS mw
FROM paths JOIN balances USING (datetime_begin, area)
GROUP BY ALL
HAVING mw > 0.05
