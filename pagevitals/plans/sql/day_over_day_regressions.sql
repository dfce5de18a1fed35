-- Daily ratings worse than on the previous calendar day.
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
ranked AS (
    SELECT *, CASE rating WHEN 'good' THEN 0 WHEN 'needs_improvement' THEN 1 WHEN 'poor' THEN 2 END AS r FROM rated_daily
)
SELECT d.property_id, d.metric_name, d.event_day, p.p75 AS prev_p75, d.p75, p.rating AS prev_rating, d.rating
FROM ranked AS d JOIN ranked AS p
  ON p.property_id = d.property_id AND p.metric_name = d.metric_name AND p.event_day = d.event_day - INTERVAL 1 DAY
WHERE d.r > p.r
