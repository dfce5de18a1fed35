-- One row per browser.
WITH hits AS (
    SELECT *, 'daily' AS source FROM export_events
    UNION ALL
    SELECT *, 'intraday' AS source FROM intraday_events
)
SELECT property_id, user_pseudo_id,
       make_timestamp(min(event_timestamp)) AS first_seen,
       make_timestamp(max(event_timestamp)) AS last_seen,
       count(*) AS n_events,
       count(DISTINCT list_filter(event_params, lambda e: e.key = 'ga_session_id' AND e.value.int_value IS NOT NULL)[1].value.int_value) AS n_sessions,
       make_timestamp(min(user_first_touch_timestamp)) AS first_touch,
       min(traffic_source.medium) AS medium
FROM hits
WHERE user_pseudo_id IS NOT NULL
GROUP BY property_id, user_pseudo_id
