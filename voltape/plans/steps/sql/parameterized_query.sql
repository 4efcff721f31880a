SELECT trade_id, power_price_area, datetime_begin, trade_exec_time, prod,
       px / 100 AS price, qty / 1000 AS qt
FROM ${join_contracts}
WHERE datetime_begin >= TIMESTAMPTZ '2024-10-26 14:50:00+00'
