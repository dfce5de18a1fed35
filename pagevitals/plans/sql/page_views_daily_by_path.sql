-- Page views and viewing browsers per day and page path.
WITH hits AS (
    SELECT *, 'daily' AS source FROM export_events
    UNION ALL
    SELECT *, 'intraday' AS source FROM intraday_events
)
SELECT property_id, event_date, nullif(regexp_extract(list_filter(event_params, lambda e: e.key = 'page_location' AND e.value.string_value IS NOT NULL)[1].value.string_value, '^[^?]*'), '') AS page_path, count(*) AS n_views, count(DISTINCT user_pseudo_id) AS n_users
FROM hits WHERE event_name = 'page_view'
GROUP BY ALL
