-- The trades that the strategy watches, in the exchange's units, with the time they arrived.
SELECT power_price_area, dlvrystart AS datetime_begin,
       row_number() OVER (
           PARTITION BY power_price_area, dlvrystart ORDER BY trade_exec_time, trade_id
       ) AS seq,
       trade_id, trade_exec_time, prod, px, qty, received_at
FROM trades JOIN contract_info USING (contract_id)
WHERE prod = 'XBID_Hour_Power' AND power_price_area IS NOT NULL
  AND epoch_us(dlvrystart) - epoch_us(trade_exec_time) BETWEEN 7200000000 AND 14400000000
