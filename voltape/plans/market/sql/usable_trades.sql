-- Each complete trade once, in the exchange's units.
SELECT DISTINCT *
FROM trades
WHERE contract_id IS NOT NULL AND trade_exec_time IS NOT NULL AND px IS NOT NULL AND qty > 0
