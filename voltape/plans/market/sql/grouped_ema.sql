WITH ticks AS MATERIALIZED ${contract_ticks}, spans(span) AS (VALUES (5), (20))
SELECT contract_id, seq, trade_id,
       max(ema) FILTER (span = 5) AS ema_short, max(ema) FILTER (span = 20) AS ema_long
FROM ticks LEFT JOIN ${moving_averages} USING (grp, seq)
GROUP BY ALL
