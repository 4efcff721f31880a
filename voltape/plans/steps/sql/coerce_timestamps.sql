SELECT line_id, texts[2] AS datetime_begin, texts[3] AS trade_exec_time,
       times[2] AS begins_at, times[3] AS executed_at
FROM ${tape_line_fields}
