WITH stances AS (
    SELECT power_price_area, datetime_begin, strategy, any_value(direction) AS stance,
           count(*) OVER (PARTITION BY power_price_area, strategy) AS n_stances
    FROM ${current_signals}
    WHERE regulation_state = 1 AND direction IN ('BUY', 'SELL')
    GROUP BY 1, 2, 3
    HAVING count(DISTINCT direction) = 1
)
SELECT power_price_area, a.strategy AS strategy_a, b.strategy AS strategy_b, count(*) AS n_shared,
       count(*) FILTER (a.stance = b.stance) AS n_same,
       count(*) FILTER (a.stance <> b.stance) AS n_opposed,
       n_shared / (any_value(a.n_stances + b.n_stances) - n_shared) AS overlap
FROM stances a JOIN stances b USING (power_price_area, datetime_begin)
WHERE a.strategy < b.strategy
GROUP BY 1, 2, 3
