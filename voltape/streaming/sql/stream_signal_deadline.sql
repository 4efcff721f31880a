SELECT power_price_area, datetime_begin, if(emitted_at IS NULL, 'expired', 'signal') AS outcome,
       coalesce(emitted_at, datetime_begin - INTERVAL 2 HOUR) AS closed_at, s.trade_id,
       count(*) AS n_trades
FROM ${tape_with_polls} LEFT JOIN ${stream_first_signal} s USING (power_price_area, datetime_begin)
WHERE first_seen <= closed_at
GROUP BY ALL
