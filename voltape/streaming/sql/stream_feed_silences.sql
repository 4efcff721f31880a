SELECT power_price_area,
       lag(received_at) OVER (PARTITION BY power_price_area ORDER BY received_at) AS silent_from,
       received_at AS silent_until,
       (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS silent_seconds
FROM trades JOIN contract_info USING (contract_id)
WHERE power_price_area IS NOT NULL
QUALIFY silent_seconds > 900
