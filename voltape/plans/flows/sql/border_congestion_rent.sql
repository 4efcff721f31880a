WITH prices AS ${hourly_spot_price}
SELECT from_area, to_area, timezone('UTC', f.datetime_begin)::DATE AS flow_date,
       count(*) AS n_hours, sum(mw) AS energy_mwh, count(b.spot - a.spot) AS n_priced,
       count(*) FILTER (b.spot - a.spot < -1e-9) AS n_adverse, sum(mw * (b.spot - a.spot)) AS rent
FROM ${upsert_current_flows} f
LEFT JOIN prices a ON a.power_price_area = from_area AND a.datetime_begin = f.datetime_begin
LEFT JOIN prices b ON b.power_price_area = to_area AND b.datetime_begin = f.datetime_begin
WHERE mw > 0
GROUP BY ALL
