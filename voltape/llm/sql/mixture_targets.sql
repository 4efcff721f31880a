-- The sizes and targets of source_mixture. Sources reach their caps in order of cap per weight, so
-- the words per weight are the most that capping any first few of them would leave to the others.
WITH sized AS (
    SELECT doc_id, source,
           len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
), sources AS (
    SELECT source, CAST(sum(size) AS BIGINT) AS source_size,
           (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sized
    GROUP BY source
), levels AS (
    SELECT *, (3 * sum(source_size) OVER rest - 2 * sum(source_size) OVER ())
        / sum(weight) OVER rest AS per_weight
    FROM sources
    WINDOW rest AS (ORDER BY source_size / weight DESC)
), targets AS (
    SELECT source, source_size, least(3 * source_size, weight * max(per_weight) OVER ()) AS target
    FROM levels
)
SELECT doc_id, size, source_size, target
FROM sized JOIN targets ON sized.source IS NOT DISTINCT FROM targets.source
