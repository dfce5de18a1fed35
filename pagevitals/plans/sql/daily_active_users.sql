-- Active browsers, sessions and hits per property and event_date.
WITH hits AS (
    SELECT *, 'daily' AS source FROM export_events
    UNION ALL
    SELECT *, 'intraday' AS source FROM intraday_events
),
rows AS (SELECT *, list_filter(event_params, lambda e: e.key = 'ga_session_id' AND e.value.int_value IS NOT NULL)[1].value.int_value AS sid FROM hits)
SELECT property_id, event_date,
       count(DISTINCT user_pseudo_id) AS n_users,
       count(DISTINCT CASE WHEN user_pseudo_id IS NOT NULL AND sid IS NOT NULL THEN (user_pseudo_id, sid) END) AS n_sessions,
       count(*) AS n_events
FROM rows
GROUP BY property_id, event_date
