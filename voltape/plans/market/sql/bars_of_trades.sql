-- The bars of barred_trades, usable trades with a bar_start, which the including query supplies.
SELECT contract_id, bar_start,
       first(px ORDER BY trade_exec_time, trade_id) / 100 AS open_price,
       max(px) / 100 AS high_price, min(px) / 100 AS low_price,
       last(px ORDER BY trade_exec_time, trade_id) / 100 AS close_price,
       count(*) AS n_trades, sum(qty) / 1000 AS volume,
       sum(px::HUGEINT * qty) / sum(qty) / 100 AS vwap
FROM barred_trades
GROUP BY ALL
