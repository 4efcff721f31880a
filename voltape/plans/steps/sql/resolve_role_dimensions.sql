SELECT dim_power_price_area_sk_from, dim_power_price_area_sk_to, count(*) AS n_rows
FROM ${keyed_flow_batches}
GROUP BY ALL
