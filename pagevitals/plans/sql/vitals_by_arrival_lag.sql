-- Nearest-rank 75th percentile of raw metric values by days of arrival lag.
WITH m AS (
    SELECT property_id, event_name AS metric_name,
           date_diff('day', strptime(event_date, '%Y%m%d')::DATE, strptime(table_suffix, '%Y%m%d')::DATE)::INTEGER AS lag_days,
           coalesce(list_filter(event_params, lambda e: e.key = 'metric_value')[1].value.double_value,
                    list_filter(event_params, lambda e: e.key = 'metric_value')[1].value.int_value) AS value
    FROM export_events
    WHERE event_name IN ('LCP', 'FID', 'CLS', 'INP', 'TTFB')
)
SELECT property_id, metric_name, lag_days, count(*) AS n_values, list_sort(list(value))[ceil(0.75 * count(value))::INTEGER] AS p75
FROM m WHERE value IS NOT NULL GROUP BY ALL
