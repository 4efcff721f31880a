-- The lines are shadowed by ones in which every compact offset has its colon.
WITH tape_lines AS (
    SELECT line_id,
           regexp_replace(line_text, '(:\d\d(?:\.\d+)?[+-]\d\d)(\d\d)', '\1:\2', 'g') AS line_text
    FROM main.tape_lines
), both_venues AS (
    SELECT power_price_area, datetime_begin, prod, price, qt, true AS on_exchange
    FROM ${validated_trades}
    UNION ALL
    SELECT power_price_area, datetime_begin, prod, price, qt, false
    FROM ${csv_tape_ingest}
    WHERE COLUMNS(*) IS NOT NULL AND qt > 0
)
SELECT power_price_area, datetime_begin,
       count(*) FILTER (on_exchange) AS exchange_trades,
       count(*) FILTER (NOT on_exchange) AS export_trades,
       coalesce(sum(qt) FILTER (on_exchange), 0) AS exchange_volume,
       coalesce(sum(qt) FILTER (NOT on_exchange), 0) AS export_volume,
       sum(price * qt) FILTER (on_exchange) / exchange_volume AS exchange_price,
       sum(price * qt) FILTER (NOT on_exchange) / export_volume AS export_price,
       sum(price * qt) / sum(qt) AS consolidated_price
FROM both_venues
WHERE prod IN ('XBID_Hour_Power', 'Local_Hour_Power')
GROUP BY power_price_area, datetime_begin
