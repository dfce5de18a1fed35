-- Nearest-rank 75th percentile of measurement maxima per browser.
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
    SELECT property_id, ga_session_id, metric_id, event_name, max(value) AS value, min(browser) AS browser
    FROM m WHERE ga_session_id IS NOT NULL AND metric_id IS NOT NULL GROUP BY ALL
)
SELECT property_id, browser, event_name AS metric_name, count(value) AS n_values,
       list_sort(list(value))[ceil(0.75 * count(value))::INTEGER] AS p75
FROM g WHERE value IS NOT NULL GROUP BY property_id, browser, event_name
