-- The rows of ticks (grp, seq, px, qty, ...), which the including query supplies, with the
-- strategy's four indicators.
WITH volume_windows(mw) AS (VALUES (5), (20)), spans(span) AS (VALUES (5), (20))
SELECT *
FROM ticks
LEFT JOIN (
    SELECT grp, seq, max(vwap) FILTER (mw = 5) AS vwap_short,
           max(vwap) FILTER (mw = 20) AS vwap_long
    FROM ${volume_window_prices}
    GROUP BY grp, seq
) USING (grp, seq)
LEFT JOIN (
    SELECT grp, seq, max(ema) FILTER (span = 5) AS ema_short,
           max(ema) FILTER (span = 20) AS ema_long
    FROM ${moving_averages}
    GROUP BY grp, seq
) USING (grp, seq)
