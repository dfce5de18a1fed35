-- Shard days per property and source, with the gaps between the first and last.
WITH hits AS (
    SELECT *, 'daily' AS source FROM export_events
    UNION ALL
    SELECT *, 'intraday' AS source FROM intraday_events
),
days AS (
    SELECT DISTINCT property_id, source, strptime(replace(table_suffix, 'intraday_', ''), '%Y%m%d')::DATE AS day FROM hits
)
SELECT property_id, source, min(day) AS first_day, max(day) AS last_day, count(day) AS n_shards,
       (date_diff('day', min(day), max(day)) + 1 - count(day))::BIGINT AS n_missing
FROM days GROUP BY property_id, source
