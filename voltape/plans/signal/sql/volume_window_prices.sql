-- The average price of the last mw traded, for each row of ticks (grp, seq, px, qty) that has
-- one and each row of volume_windows (mw). The including query supplies both.
WITH stretches AS (
    SELECT grp, seq, px, qty, coalesce(px IS NOT NULL AND qty >= 0, false) AS usable,
           count(*) FILTER (NOT usable) OVER (PARTITION BY grp ORDER BY seq) AS stretch
    FROM ticks
), laid_out AS MATERIALIZED (
    SELECT *, sum(qty) OVER so_far AS volume, sum(px::HUGEINT * qty) OVER so_far AS turnover
    FROM stretches
    WHERE usable
    WINDOW so_far AS (PARTITION BY grp, stretch ORDER BY seq)
), positions AS (
    -- Along the volume, each window's start follows the start of its oldest trade.
    SELECT grp, stretch, volume - qty AS begins, struct_pack(px, volume, turnover) AS trade
    FROM laid_out
    WHERE qty > 0
    UNION ALL BY NAME
    SELECT grp, stretch, volume - mw * 1000 AS begins, seq, mw, turnover
    FROM laid_out, volume_windows
)
SELECT grp, seq, mw,
       (turnover - oldest.turnover + oldest.px * (oldest.volume - begins)) / (mw * 100000) AS vwap
FROM (
    SELECT *, last_value(trade IGNORE NULLS) OVER along AS oldest
    FROM positions
    WINDOW along AS (PARTITION BY grp, stretch ORDER BY begins, seq NULLS FIRST)
)
WHERE seq IS NOT NULL AND begins >= 0
