-- Daily 75th percentiles far from the median of the preceding 14 days.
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
),
base AS (
    SELECT d.property_id, d.metric_name, d.event_day, d.p75, list(b.p75) AS vals
    FROM rated_daily AS d JOIN rated_daily AS b
      ON b.property_id = d.property_id AND b.metric_name = d.metric_name
     AND b.event_day >= d.event_day - INTERVAL 14 DAY AND b.event_day <= d.event_day - INTERVAL 1 DAY
    GROUP BY d.property_id, d.metric_name, d.event_day, d.p75
    HAVING count(*) >= 7
),
med AS (SELECT *, list_median(vals) AS baseline_median FROM base),
mad AS (SELECT *, list_median(list_transform(vals, lambda x: abs(x - baseline_median))) AS mad FROM med)
SELECT property_id, metric_name, event_day, p75, baseline_median, mad,
       (abs(p75 - baseline_median) > 3 * 1.4826 * mad) OR (mad = 0 AND p75 <> baseline_median) AS anomaly
FROM mad
