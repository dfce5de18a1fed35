-- Sessions cut at gaps of more than 30 minutes in each browser's hits.
WITH hits AS (
    SELECT *, 'daily' AS source FROM export_events
    UNION ALL
    SELECT *, 'intraday' AS source FROM intraday_events
),
rows AS (
    SELECT property_id, user_pseudo_id, event_timestamp, list_filter(event_params, lambda e: e.key = 'ga_session_id' AND e.value.int_value IS NOT NULL)[1].value.int_value AS sid,
           CASE WHEN lag(event_timestamp) OVER w IS NULL
                  OR event_timestamp - lag(event_timestamp) OVER w > 1800000000 THEN 1 ELSE 0 END AS fresh
    FROM hits
    WHERE user_pseudo_id IS NOT NULL
    WINDOW w AS (PARTITION BY property_id, user_pseudo_id ORDER BY event_timestamp)
),
numbered AS (
    SELECT *, sum(fresh) OVER (PARTITION BY property_id, user_pseudo_id ORDER BY event_timestamp
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM rows
)
SELECT property_id, user_pseudo_id, session_no::INTEGER AS session_no,
       make_timestamp(min(event_timestamp)) AS started_at,
       make_timestamp(max(event_timestamp)) AS ended_at,
       count(*) AS n_events,
       count(DISTINCT sid) AS n_client_ids
FROM numbered
GROUP BY property_id, user_pseudo_id, session_no
