-- Engaged share of sessions by the rating of their largest INP.
WITH {summary},
s AS (
    SELECT property_id, ga_session_id, max(metric_value) AS inp, bool_or(session_engagement = 'Engaged') AS engaged
    FROM summary WHERE metric_name = 'INP' GROUP BY ALL HAVING max(metric_value) IS NOT NULL
),
r AS (
    SELECT s.*, CASE WHEN inp <= t.good_max THEN 'good' WHEN inp > t.poor_above THEN 'poor' ELSE 'needs_improvement' END AS inp_rating
    FROM s LEFT JOIN vital_thresholds AS t ON t.metric_name = 'INP'
)
SELECT property_id, inp_rating, count(*) AS n_sessions, count(*) FILTER (WHERE engaged) AS n_engaged,
       (count(*) FILTER (WHERE engaged)) / count(*) AS engaged_share
FROM r GROUP BY ALL
