-- Active browsers, sessions and hits per site and five-minute UTC window.
WITH hits AS (
    SELECT * FROM export_events
    UNION ALL
    SELECT * FROM intraday_events
),
r AS (
    SELECT property_id, make_timestamp((event_timestamp // 300000000) * 300000000) AS window_start, user_pseudo_id,
           list_filter(event_params, lambda e: e.key = 'ga_session_id' AND e.value.int_value IS NOT NULL)[1].value.int_value AS sid
    FROM hits
)
SELECT property_id, window_start, count(DISTINCT user_pseudo_id) AS n_users,
       count(DISTINCT CASE WHEN user_pseudo_id IS NOT NULL AND sid IS NOT NULL THEN (user_pseudo_id, sid) END) AS n_sessions,
       count(*) AS n_events
FROM r GROUP BY ALL
