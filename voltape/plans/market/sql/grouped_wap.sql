SELECT power_price_area, prod, dlvrystart AS datetime_begin, count(*) AS n_trades,
       coalesce(sum(qty), 0) / 1000 AS volume,
       coalesce(sum(px::HUGEINT * qty), 0) / nullif(sum(qty), 0) / 100 AS wap
FROM trades JOIN contract_info USING (contract_id)
WHERE power_price_area IS NOT NULL AND prod IS NOT NULL AND dlvrystart IS NOT NULL
GROUP BY ALL
