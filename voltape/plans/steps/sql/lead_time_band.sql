FROM ${join_contracts}
WHERE trade_exec_time BETWEEN datetime_begin - INTERVAL 4 HOUR AND datetime_begin - INTERVAL 2 HOUR
