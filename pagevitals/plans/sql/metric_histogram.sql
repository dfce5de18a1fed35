-- Raw values per fixed-width bin.
WITH {summary},
w AS (
    SELECT property_id, metric_name, raw,
           CASE metric_name WHEN 'LCP' THEN 250.0 WHEN 'FID' THEN 10.0 WHEN 'INP' THEN 25.0
                            WHEN 'TTFB' THEN 100.0 WHEN 'CLS' THEN 0.025 END AS width
    FROM valued
)
SELECT property_id, metric_name, floor(raw / width) * width AS bin_start, count(*) AS n_values
FROM w GROUP BY ALL
