-- Share of sessions (browser, client session id) with a purchase, by UTC start day.
WITH hits AS (
    SELECT *, 'daily' AS source FROM export_events
    UNION ALL
    SELECT *, 'intraday' AS source FROM intraday_events
),
sessions AS (
    SELECT property_id, user_pseudo_id, list_filter(event_params, lambda e: e.key = 'ga_session_id' AND e.value.int_value IS NOT NULL)[1].value.int_value AS sid,
           min(event_timestamp) AS started,
           count(*) FILTER (WHERE event_name = 'purchase') AS n_purchases
    FROM hits
    WHERE user_pseudo_id IS NOT NULL AND list_filter(event_params, lambda e: e.key = 'ga_session_id' AND e.value.int_value IS NOT NULL)[1].value.int_value IS NOT NULL
    GROUP BY ALL
)
SELECT property_id, make_timestamp(started)::DATE AS day, count(*) AS n_sessions,
       count(*) FILTER (WHERE n_purchases >= 1) AS n_purchasing,
       (count(*) FILTER (WHERE n_purchases >= 1)) / count(*) AS conversion_rate
FROM sessions
GROUP BY ALL
