SELECT trade_id, received_at,
       time_bucket(INTERVAL 1 HOUR, received_at + INTERVAL 4 HOUR) AS target,
       time_bucket(INTERVAL 1 HOUR, received_at + INTERVAL 2 HOUR) AS deadline
FROM trades
