SELECT * EXCLUDE (seq, prod)
FROM ${trade_tape} LEFT JOIN ${hourly_spot_price} USING (power_price_area, datetime_begin)
