SELECT DISTINCT ON (power_price_area, datetime_begin) * FROM ${momentum_flag} ORDER BY seq
