SELECT * REPLACE (
    nullif(power_price_area, 'None') AS power_price_area,
    nullif(prod, 'None') AS prod,
    nullif(remark, 'None') AS remark
)
FROM contract_info
