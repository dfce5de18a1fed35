-- One row per failed rule per raw hit.
WITH hits AS (
    SELECT *, 'daily' AS source FROM export_events
    UNION ALL
    SELECT *, 'intraday' AS source FROM intraday_events
),
checked AS (
    SELECT source, table_suffix, property_id, event_timestamp, event_name, user_pseudo_id,
        event_name IN ('LCP', 'FID', 'CLS', 'INP', 'TTFB', 'first_visit', 'purchase') AS tracked,
        event_name IN ('LCP', 'FID', 'CLS', 'INP', 'TTFB') AS metric,
        coalesce(event_params, []) AS p,
        event_params IS NULL OR len(event_params) = 0 AS no_params
    FROM hits
),
rules AS (
    SELECT *,
        [
            CASE WHEN event_name IS NULL THEN 'no_event_name' END,
            CASE WHEN no_params THEN 'no_params' END,
            CASE WHEN coalesce(tracked, false)
                  AND len(list_filter(p, lambda e: e.key = 'ga_session_id' AND e.value.int_value IS NOT NULL)) = 0 THEN 'no_session_id' END,
            CASE WHEN coalesce(tracked, false)
                  AND len(list_filter(p, lambda e: e.key IN ('ga_session_id', 'metric_id', 'page_location', 'debug_target', 'session_engaged', 'metric_value')))
                      > len(list_distinct(list_transform(list_filter(p, lambda e: e.key IN ('ga_session_id', 'metric_id', 'page_location', 'debug_target', 'session_engaged', 'metric_value')), lambda e: e.key)))
                 THEN 'repeated_key' END,
            CASE WHEN len(list_filter(p, lambda e: e.key = 'session_engaged' AND e.value.double_value IS NULL AND e.value.int_value IS NULL
                                          AND e.value.string_value IS NOT NULL
                                          AND TRY_CAST(trim(e.value.string_value) AS DECIMAL(38, 9)) IS NULL)) > 0 THEN 'bad_engaged_flag' END,
            CASE WHEN coalesce(metric, false)
                  AND len(list_filter(p, lambda e: e.key = 'metric_value' AND (e.value.double_value IS NOT NULL OR e.value.int_value IS NOT NULL))) = 0
                  AND len(list_filter(p, lambda e: e.key = 'metric_value' AND e.value.string_value IS NOT NULL)) > 0 THEN 'text_metric_value' END
        ] AS r
    FROM checked
)
SELECT source, table_suffix, property_id, event_timestamp, event_name, user_pseudo_id, rule
FROM (SELECT *, unnest(list_filter(r, lambda x: x IS NOT NULL)) AS rule FROM rules)
