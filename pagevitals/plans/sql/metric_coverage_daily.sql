-- Share of sessions with summary rows on a day that reported each metric.
WITH {summary},
s AS (SELECT property_id, event_day, count(DISTINCT ga_session_id) AS n_sessions FROM summary GROUP BY ALL),
m AS (SELECT property_id, event_day, metric_name, count(DISTINCT ga_session_id) AS n_reporting FROM summary GROUP BY ALL)
SELECT m.property_id, m.event_day, m.metric_name, m.n_reporting, s.n_sessions, m.n_reporting / s.n_sessions AS share
FROM m JOIN s USING (property_id, event_day)
