-- Engaged time per page path from engagement hits.
WITH hits AS (
    SELECT *, 'daily' AS source FROM export_events
    UNION ALL
    SELECT *, 'intraday' AS source FROM intraday_events
),
rows AS (
    SELECT property_id, nullif(regexp_extract(list_filter(event_params, lambda e: e.key = 'page_location' AND e.value.string_value IS NOT NULL)[1].value.string_value, '^[^?]*'), '') AS page_path,
           list_filter(event_params, lambda e: e.key = 'engagement_time_msec' AND e.value.int_value IS NOT NULL)[1].value.int_value AS msec
    FROM hits WHERE event_name = 'user_engagement'
)
SELECT property_id, page_path, count(*) AS n_hits, sum(msec)::BIGINT AS total_msec, sum(msec) / count(*) AS mean_msec
FROM rows WHERE msec IS NOT NULL GROUP BY ALL
