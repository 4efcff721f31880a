SELECT power_price_area, datetime_begin,
       coalesce(sum(outflow) FILTER (outflow > 0), 0) AS export_mw,
       coalesce(-sum(outflow) FILTER (outflow < 0), 0) AS import_mw,
       sum(outflow) AS net_export_mw, count(DISTINCT neighbour) AS n_neighbours
FROM (
    SELECT datetime_begin, unnest([from_area, to_area]) AS power_price_area,
           unnest([to_area, from_area]) AS neighbour, unnest([mw, -mw]) AS outflow
    FROM ${upsert_current_flows}
    WHERE mw IS NOT NULL
)
GROUP BY ALL
