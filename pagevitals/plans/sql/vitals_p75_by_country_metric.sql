-- Nearest-rank 75th percentile per country and metric.
WITH {summary},
grouped AS (
    SELECT property_id, country, metric_name, count(*) AS n_values, list_sort(list(metric_value))[ceil(0.75 * count(metric_value))::INTEGER] AS p75,
           list_sort(list(raw))[ceil(0.75 * count(raw))::INTEGER] AS raw75, any_value(good_max) AS good_max, any_value(poor_above) AS poor_above
    FROM valued GROUP BY property_id, country, metric_name
)
SELECT property_id, country, metric_name, n_values, p75,
       CASE WHEN raw75 <= good_max THEN 'good' WHEN raw75 > poor_above THEN 'poor' ELSE 'needs_improvement' END AS rating
FROM grouped
