-- Nearest-rank 75th percentile of raw metric reports per site, metric and UTC hour.
WITH hits AS (
    SELECT * FROM export_events
    UNION ALL
    SELECT * FROM intraday_events
),
m AS (
    SELECT property_id, event_name AS metric_name,
           date_trunc('hour', make_timestamp(event_timestamp)) AS window_start,
           coalesce(list_filter(event_params, lambda e: e.key = 'metric_value')[1].value.double_value,
                    list_filter(event_params, lambda e: e.key = 'metric_value')[1].value.int_value) AS value
    FROM hits
    WHERE event_name IN ('LCP', 'FID', 'CLS', 'INP', 'TTFB')
)
SELECT property_id, metric_name, window_start, count(*) AS n_values,
       list_sort(list(value))[ceil(0.75 * count(*))::INTEGER] AS p75
FROM m WHERE value IS NOT NULL
GROUP BY ALL
