-- Pages passing LCP, INP and CLS by their 75th percentiles.
WITH {summary},
pm AS (
    SELECT property_id, page_path, metric_name, list_sort(list(metric_value))[ceil(0.75 * count(metric_value))::INTEGER] AS p75,
           any_value(good_max) AS good_max
    FROM valued WHERE page_path IS NOT NULL GROUP BY ALL
),
pages AS (
    SELECT property_id, page_path,
        max(p75) FILTER (WHERE metric_name = 'LCP') AS p75_lcp,
        max(p75) FILTER (WHERE metric_name = 'INP') AS p75_inp,
        max(p75) FILTER (WHERE metric_name = 'CLS') AS p75_cls,
        coalesce(bool_or(metric_name = 'LCP' AND p75 * 1000 <= good_max), false)
          AND coalesce(bool_or(metric_name = 'INP' AND p75 <= good_max), false)
          AND coalesce(bool_or(metric_name = 'CLS' AND p75 <= good_max), false) AS passes
    FROM pm GROUP BY property_id, page_path
)
SELECT * FROM pages
