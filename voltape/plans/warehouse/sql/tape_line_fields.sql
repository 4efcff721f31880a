-- The six fields of each well-formed line as text, as times and as numbers.
WITH split AS (
    SELECT line_id, line_text,
           regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw
    FROM tape_lines
), unquoted AS (
    SELECT line_id,
           list_transform(raw, lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f),
               ''))
               AS texts
    FROM split
    WHERE len(raw) = 6 AND array_to_string(raw, ',') = line_text
)
SELECT line_id, texts,
       list_transform(
           list_transform(texts, lambda f: regexp_extract(
               trim(f, ' '),
               '^(\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d)(?:[ T]((?:[01]\d|2[0-3]):[0-5]\d)'
               || '(:[0-5]\d(?:\.\d{1,6})?)?(?:Z|([+-])(0\d|1[0-7])(?::([0-5]\d))?)?)?$',
               ['date', 'clock', 'seconds', 'sign', 'east_hours', 'east_minutes']
           )),
           lambda p: timezone('UTC', TRY_CAST(
               replace(p.date, '/', '-') || ' ' || coalesce(nullif(p.clock, ''), '00:00')
               || coalesce(nullif(p.seconds, ''), ':00') AS TIMESTAMP
           )) - to_minutes(
               if(p.sign = '-', -1, 1)
                   * (60 * ('0' || p.east_hours)::INT + ('0' || p.east_minutes)::INT)
           )
       ) AS times,
       list_transform(texts, lambda f: if(
           regexp_full_match(f, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
           AND isfinite(TRY_CAST(f AS DOUBLE)),
           TRY_CAST(f AS DOUBLE), NULL
       )) AS numbers
FROM unquoted
WHERE texts[1] IS DISTINCT FROM 'power_price_area'
