SELECT line_id, texts[1] AS power_price_area, times[2] AS datetime_begin,
       times[3] AS trade_exec_time,
       texts[4] AS prod, numbers[5] AS price, numbers[6] AS qt
FROM ${tape_line_fields}
