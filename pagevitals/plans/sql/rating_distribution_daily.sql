-- Good, needs-improvement and poor counts and shares per day and metric.
WITH {summary},
r AS (SELECT *, CASE WHEN raw <= good_max THEN 'good' WHEN raw > poor_above THEN 'poor' WHEN raw IS NOT NULL THEN 'needs_improvement' END AS rating FROM valued)
SELECT property_id, event_day, metric_name,
       count(*) FILTER (WHERE rating = 'good') AS n_good,
       count(*) FILTER (WHERE rating = 'needs_improvement') AS n_needs_improvement,
       count(*) FILTER (WHERE rating = 'poor') AS n_poor,
       (count(*) FILTER (WHERE rating = 'good')) / count(*) AS share_good,
       (count(*) FILTER (WHERE rating = 'needs_improvement')) / count(*) AS share_needs_improvement,
       (count(*) FILTER (WHERE rating = 'poor')) / count(*) AS share_poor
FROM r GROUP BY property_id, event_day, metric_name
