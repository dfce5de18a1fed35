-- The page that follows each page within a session, runs of one page counting once.
WITH hits AS (
    SELECT * FROM export_events
    UNION ALL
    SELECT * FROM intraday_events
),
views AS (
    SELECT DISTINCT property_id, user_pseudo_id, event_timestamp,
           list_filter(event_params, lambda e: e.key = 'ga_session_id' AND e.value.int_value IS NOT NULL)[1].value.int_value AS sid,
           nullif(regexp_extract(list_filter(event_params, lambda e: e.key = 'page_location' AND e.value.string_value IS NOT NULL)[1].value.string_value, '^[^?]*'), '') AS page_path
    FROM hits WHERE event_name = 'page_view'
),
numbered AS (
    SELECT *, row_number() OVER w - row_number() OVER (PARTITION BY property_id, user_pseudo_id, sid, page_path ORDER BY event_timestamp) AS run, row_number() OVER w AS place
    FROM views WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL AND page_path IS NOT NULL
    WINDOW w AS (PARTITION BY property_id, user_pseudo_id, sid ORDER BY event_timestamp, page_path)
),
visits AS (SELECT property_id, user_pseudo_id, sid, page_path, run, min(place) AS place FROM numbered GROUP BY ALL),
moves AS (SELECT property_id, page_path, lead(page_path) OVER (PARTITION BY property_id, user_pseudo_id, sid ORDER BY place) AS next_path FROM visits)
SELECT property_id, page_path, next_path, count(*) AS n_moves, count(*) / sum(count(*)) OVER (PARTITION BY property_id, page_path) AS share
FROM moves GROUP BY property_id, page_path, next_path
