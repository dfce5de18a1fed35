-- LCP of each session's earliest LCP row, per landing page.
WITH {summary},
l AS (
    SELECT property_id, ga_session_id,
           arg_min((page_path, metric_value), (event_timestamp, metric_id IS NULL, metric_id)) AS landing
    FROM valued WHERE metric_name = 'LCP' GROUP BY ALL
)
SELECT property_id, landing[1] AS page_path, count(*) AS n_sessions, list_sort(list(landing[2]))[ceil(0.75 * count(landing[2]))::INTEGER] AS p75_lcp
FROM l GROUP BY ALL
