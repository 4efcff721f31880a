SELECT *, greatest(0, max(cumulative_profit) OVER (PARTITION BY power_price_area
    ORDER BY delivery_date))
              - cumulative_profit AS drawdown
FROM (
    SELECT power_price_area, timezone('UTC', datetime_begin)::DATE AS delivery_date,
           count(*) AS n_signals, count(*) FILTER (profit > 1e-9) AS n_wins,
           sum(profit) AS daily_profit,
           sum(daily_profit) OVER (PARTITION BY power_price_area ORDER BY delivery_date)
               AS cumulative_profit
    FROM ${signal_outcomes}
    WHERE profit IS NOT NULL
    GROUP BY 1, 2
)
