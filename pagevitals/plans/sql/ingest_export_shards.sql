-- What each loaded shard holds.
WITH hits AS (
    SELECT *, 'daily' AS source FROM export_events
    UNION ALL
    SELECT *, 'intraday' AS source FROM intraday_events
)
SELECT property_id, source, table_suffix, count(*) AS n_rows,
       count(*) FILTER (WHERE event_name IN ('LCP', 'FID', 'CLS', 'INP', 'TTFB', 'first_visit', 'purchase')) AS n_tracked,
       make_timestamp(min(event_timestamp)) AS first_event, make_timestamp(max(event_timestamp)) AS last_event
FROM hits
GROUP BY property_id, source, table_suffix
