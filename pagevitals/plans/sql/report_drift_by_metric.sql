-- Growth from the first to the largest report of measurements reported twice or more.
WITH hits AS (
    SELECT * FROM export_events
    UNION ALL
    SELECT * FROM intraday_events
),
m AS (
    SELECT property_id, event_name, event_timestamp, device.browser AS browser,
        list_filter(event_params, lambda e: e.key = 'ga_session_id')[1].value.int_value AS ga_session_id,
        list_filter(event_params, lambda e: e.key = 'metric_id')[1].value.string_value AS metric_id,
        coalesce(list_filter(event_params, lambda e: e.key = 'metric_value')[1].value.double_value,
                 list_filter(event_params, lambda e: e.key = 'metric_value')[1].value.int_value) AS value
    FROM hits
    WHERE event_name IN ('LCP', 'FID', 'CLS', 'INP', 'TTFB')
),
g AS (
    SELECT property_id, ga_session_id, metric_id, event_name, count(*) AS n,
           arg_min(value, (event_timestamp, value)) AS first_value, max(value) AS max_value
    FROM m WHERE ga_session_id IS NOT NULL AND metric_id IS NOT NULL AND value IS NOT NULL GROUP BY ALL
)
SELECT property_id, event_name AS metric_name, count(*) AS n_measurements,
       count(*) FILTER (WHERE max_value > first_value) AS n_grown, avg(max_value - first_value) AS mean_growth
FROM g WHERE n >= 2 GROUP BY ALL
