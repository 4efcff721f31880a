WITH members AS (
    SELECT unnest(['dim_power_price_area_sk_from', 'dim_power_price_area_sk_to']) AS column_name,
           eic_code AS member_text, dim_power_price_area_sk AS sk
    FROM dim_power_price_area
    UNION ALL
    SELECT 'dim_power_grid_sk', eic_code, dim_power_grid_sk FROM dim_power_grid
    UNION ALL
    SELECT 'dim_data_provider_sk', label, label_sk FROM dim_labels WHERE dim_name = 'data_provider'
), strangers AS (
    SELECT column_name, member_text, count(*) AS n_rows, count(DISTINCT batch_id) AS n_batches,
           min(datetime_begin) AS first_begin, max(datetime_begin) AS last_begin
    FROM (UNPIVOT flow_batches ON COLUMNS('^dim_') INTO NAME column_name VALUE member_text)
    ANTI JOIN members USING (column_name, member_text)
    GROUP BY ALL
), letters AS (
    SELECT 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals
)
SELECT s.*, (
    SELECT min(sk)
    FROM members m
    WHERE m.column_name = s.column_name
      AND translate(trim(m.member_text, ' '), capitals, lower(capitals))
        = translate(trim(s.member_text, ' '), capitals, lower(capitals))
) AS suggested_sk
FROM strangers s, letters
