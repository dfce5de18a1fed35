-- Hits per shard with NULL or placeholder acquisition fields.
WITH hits AS (
    SELECT *, 'daily' AS source FROM export_events
    UNION ALL
    SELECT *, 'intraday' AS source FROM intraday_events
)
SELECT property_id, source, table_suffix, count(*) AS n_rows,
       count(*) FILTER (WHERE traffic_source.medium IS NULL) AS n_null_medium,
       count(*) FILTER (WHERE trim(traffic_source.medium) IN ('(not set)', '(none)', '')) AS n_placeholder_medium,
       count(*) FILTER (WHERE traffic_source.source IS NULL) AS n_null_source,
       count(*) FILTER (WHERE trim(traffic_source.source) IN ('(not set)', '(none)', '')) AS n_placeholder_source,
       count(*) FILTER (WHERE traffic_source.name IS NULL) AS n_null_name,
       count(*) FILTER (WHERE trim(traffic_source.name) IN ('(not set)', '(none)', '')) AS n_placeholder_name
FROM hits GROUP BY property_id, source, table_suffix
