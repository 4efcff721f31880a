SELECT contract_id, trade_exec_time, trade_id, seq
FROM ${contract_ticks}
ORDER BY contract_id NULLS LAST, seq
