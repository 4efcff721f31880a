WITH ticks AS MATERIALIZED ${contract_ticks}, volume_windows(mw) AS (VALUES (5), (20), (1000))
SELECT contract_id, seq, trade_id,
       max(vwap) FILTER (mw = 5) AS vwap_5,
       max(vwap) FILTER (mw = 20) AS vwap_20,
       max(vwap) FILTER (mw = 1000) AS vwap_1000
FROM ticks LEFT JOIN ${volume_window_prices} USING (grp, seq)
GROUP BY ALL
