SELECT DISTINCT t.*, power_price_area, prod, dlvrystart
FROM trades t LEFT JOIN contract_info USING (contract_id)
