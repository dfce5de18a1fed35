-- Purchase conversion of sessions by the rating of their largest LCP.
WITH {summary},
s AS (
    SELECT property_id, ga_session_id, max(metric_value) * 1000 AS lcp
    FROM summary WHERE metric_name = 'LCP' GROUP BY ALL HAVING max(metric_value) IS NOT NULL
),
buyers AS (
    SELECT DISTINCT property_id,
           list_filter(event_params, lambda e: e.key = 'ga_session_id' AND e.value.int_value IS NOT NULL)[1].value.int_value AS ga_session_id
    FROM hits WHERE event_name = 'purchase'
),
r AS (
    SELECT s.*, b.ga_session_id IS NOT NULL AS buys,
           CASE WHEN lcp <= t.good_max THEN 'good' WHEN lcp > t.poor_above THEN 'poor' ELSE 'needs_improvement' END AS lcp_rating
    FROM s LEFT JOIN buyers AS b USING (property_id, ga_session_id)
    LEFT JOIN vital_thresholds AS t ON t.metric_name = 'LCP'
)
SELECT property_id, lcp_rating, count(*) AS n_sessions, count(*) FILTER (WHERE buys) AS n_converting,
       (count(*) FILTER (WHERE buys)) / count(*) AS conversion_rate
FROM r GROUP BY ALL
