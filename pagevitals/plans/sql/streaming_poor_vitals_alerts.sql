-- 15-minute windows with at least 20 metric reports of which more than a quarter are poor.
WITH hits AS (
    SELECT * FROM export_events
    UNION ALL
    SELECT * FROM intraday_events
),
m AS (
    SELECT property_id, event_name AS metric_name,
           make_timestamp((event_timestamp // 900000000) * 900000000) AS window_start,
           coalesce(list_filter(event_params, lambda e: e.key = 'metric_value')[1].value.double_value,
                    list_filter(event_params, lambda e: e.key = 'metric_value')[1].value.int_value) AS value
    FROM hits
    WHERE event_name IN ('LCP', 'FID', 'CLS', 'INP', 'TTFB')
),
w AS (
    SELECT m.property_id, m.metric_name, m.window_start, count(*) AS n_values,
           count(*) FILTER (WHERE m.value > t.poor_above) AS n_poor
    FROM m LEFT JOIN vital_thresholds AS t USING (metric_name)
    WHERE m.value IS NOT NULL
    GROUP BY ALL
)
SELECT property_id, metric_name, window_start, n_values, n_poor, n_poor / n_values AS poor_share
FROM w WHERE n_values >= 20 AND n_poor / n_values > 0.25
