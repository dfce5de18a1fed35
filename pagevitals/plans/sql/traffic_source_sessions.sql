-- Sessions, browsers and purchasing sessions per acquisition channel.
WITH hits AS (
    SELECT *, 'daily' AS source FROM export_events
    UNION ALL
    SELECT *, 'intraday' AS source FROM intraday_events
),
sessions AS (
    SELECT property_id, user_pseudo_id, list_filter(event_params, lambda e: e.key = 'ga_session_id' AND e.value.int_value IS NOT NULL)[1].value.int_value AS sid,
           min(traffic_source.medium) AS medium, min(traffic_source.source) AS source, min(traffic_source.name) AS name,
           count(*) FILTER (WHERE event_name = 'purchase') AS n_purchases
    FROM hits
    WHERE user_pseudo_id IS NOT NULL AND list_filter(event_params, lambda e: e.key = 'ga_session_id' AND e.value.int_value IS NOT NULL)[1].value.int_value IS NOT NULL
    GROUP BY ALL
)
SELECT property_id, medium, source, name, count(*) AS n_sessions, count(DISTINCT user_pseudo_id) AS n_users,
       count(*) FILTER (WHERE n_purchases >= 1) AS n_purchasing
FROM sessions GROUP BY ALL
