-- Follows offers (fact, turn, fact_value), which the including query supplies, turn by turn.
-- held is what the fact's last turn to store anything had stored before this turn.
WITH RECURSIVE turns AS MATERIALIZED (
    SELECT fact, turn, list(fact_value) AS offered,
           row_number() OVER (PARTITION BY fact ORDER BY turn NULLS FIRST) AS nth
    FROM offers
    GROUP BY fact, turn
), history AS (
    SELECT *, offered[0:0] AS held FROM turns WHERE nth = 1
    UNION ALL
    SELECT t.*, if(len(fresh) > 0, fresh, held)
    FROM (
        SELECT *, list_filter(offered, lambda v: v IS NULL OR NOT list_contains(held, v)) AS fresh
        FROM history
    ) h
    JOIN turns t ON t.fact = h.fact AND t.nth = h.nth + 1
)
SELECT o.* EXCLUDE (fact, turn)
FROM offers o JOIN history USING (fact, turn)
WHERE o.fact_value IS NULL OR list_count(o.fact) < len(o.fact)
    OR NOT list_contains(held, o.fact_value)
