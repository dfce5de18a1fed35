-- Trailing 28-day nearest-rank 75th percentile on days with data, with its rating.
WITH {summary},
days AS (SELECT DISTINCT property_id, metric_name, event_day FROM valued),
win AS (
    SELECT d.property_id, d.metric_name, d.event_day, count(*) AS n_values,
           list_sort(list(v.metric_value))[ceil(0.75 * count(v.metric_value))::INTEGER] AS p75,
           any_value(v.good_max) AS good_max, any_value(v.poor_above) AS poor_above
    FROM days AS d JOIN valued AS v
      ON v.property_id = d.property_id AND v.metric_name = d.metric_name
     AND v.event_day BETWEEN d.event_day - INTERVAL 27 DAY AND d.event_day
    GROUP BY d.property_id, d.metric_name, d.event_day
)
SELECT property_id, metric_name, event_day, n_values, p75,
       CASE WHEN CASE WHEN metric_name = 'LCP' THEN p75 * 1000 ELSE p75 END <= good_max THEN 'good' WHEN CASE WHEN metric_name = 'LCP' THEN p75 * 1000 ELSE p75 END > poor_above THEN 'poor' WHEN CASE WHEN metric_name = 'LCP' THEN p75 * 1000 ELSE p75 END IS NOT NULL THEN 'needs_improvement' END AS rating
FROM win
