SELECT trade_id, received_at,
       timezone('Europe/Copenhagen', received_at) - INTERVAL 24 HOUR AS local_cutoff
FROM trades
