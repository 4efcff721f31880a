SELECT trade_id, contract_id, power_price_area, dlvrystart AS datetime_begin, prod,
       trade_exec_time, px / 100 AS price, qty / 1000 AS qt, received_at
FROM ${usable_trades} JOIN contract_info USING (contract_id)
WHERE power_price_area IS NOT NULL AND prod IS NOT NULL AND dlvrystart IS NOT NULL
