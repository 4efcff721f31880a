-- Each pair of areas with any flow between them, in both orders.
SELECT DISTINCT unnest([from_area, to_area]) AS power_price_area,
                unnest([to_area, from_area]) AS neighbour_area
FROM ${upsert_current_flows}
