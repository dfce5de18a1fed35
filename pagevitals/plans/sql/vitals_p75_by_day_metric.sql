-- Daily nearest-rank 75th percentile per metric with its rating.
WITH {summary},
daily AS (
    SELECT property_id, event_day, metric_name, count(*) AS n_values, list_sort(list(metric_value))[ceil(0.75 * count(metric_value))::INTEGER] AS p75,
           any_value(good_max) AS good_max, any_value(poor_above) AS poor_above
    FROM valued GROUP BY property_id, event_day, metric_name
),
rated_daily AS (
    SELECT property_id, event_day, metric_name, n_values, p75,
           CASE WHEN CASE WHEN metric_name = 'LCP' THEN p75 * 1000 ELSE p75 END <= good_max THEN 'good' WHEN CASE WHEN metric_name = 'LCP' THEN p75 * 1000 ELSE p75 END > poor_above THEN 'poor' WHEN CASE WHEN metric_name = 'LCP' THEN p75 * 1000 ELSE p75 END IS NOT NULL THEN 'needs_improvement' END AS rating
    FROM daily
)
SELECT * FROM rated_daily
