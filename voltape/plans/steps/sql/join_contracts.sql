SELECT t.*, power_price_area, dlvrystart AS datetime_begin, prod
FROM trades t JOIN contract_info USING (contract_id)
