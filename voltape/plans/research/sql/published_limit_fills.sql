SELECT price_fact_id, s.power_price_area, s.datetime_begin, strategy, direction,
       count(trade_id) AS n_matches, coalesce(sum(qt), 0) AS matched_volume,
       first(trade_id ORDER BY trade_exec_time, trade_id) AS first_trade_id,
       min(trade_exec_time) AS first_match_at
FROM ${current_signals} s
LEFT JOIN ${hourly_trades} t
    ON t.power_price_area = s.power_price_area AND t.datetime_begin = s.datetime_begin
   AND trade_exec_time > published_at AND lead_us >= 0
   AND if(direction = 'BUY', price::DECIMAL(20, 2) <= limit_price,
       price::DECIMAL(20, 2) >= limit_price)
WHERE limit_price IS NOT NULL AND direction IN ('BUY', 'SELL') AND product_type = 'XBID'
  AND granularity = '60_MIN'
GROUP BY ALL
