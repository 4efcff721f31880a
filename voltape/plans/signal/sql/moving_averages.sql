-- The exponential moving average for each row of ticks (grp, seq, px) that has one and each row
-- of spans (span). The including query supplies both.
WITH RECURSIVE priced AS MATERIALIZED (
    SELECT grp, seq, px / 100 AS price, row_number() OVER in_order AS nth,
           seq - lag(seq) OVER in_order AS steps
    FROM ticks
    WHERE px IS NOT NULL
    WINDOW in_order AS (PARTITION BY grp ORDER BY seq)
), smoothed AS (
    SELECT grp, seq, nth, span, 2 / (span + 1) AS a, price AS ema FROM priced, spans WHERE nth = 1
    UNION ALL
    SELECT p.grp, p.seq, p.nth, span, a,
           (pow(1 - a, steps) * ema + a * price) / (pow(1 - a, steps) + a)
    FROM smoothed s JOIN priced p ON p.grp = s.grp AND p.nth = s.nth + 1
)
SELECT grp, seq, span,
       last_value(s.ema IGNORE NULLS) OVER so_far AS ema
FROM (SELECT grp, seq, span FROM ticks, spans) LEFT JOIN smoothed s USING (grp, seq, span)
WINDOW so_far AS (PARTITION BY grp, span ORDER BY seq)
QUALIFY count(s.ema) OVER so_far > 0
