-- NULL names and case or spacing variants of the tracked names.
WITH hits AS (
    SELECT *, 'daily' AS source FROM export_events
    UNION ALL
    SELECT *, 'intraday' AS source FROM intraday_events
),
named AS (
    SELECT source, event_name,
           CASE lower(regexp_replace(event_name, '^\s+|\s+$', '', 'g'))
               WHEN 'lcp' THEN 'LCP' WHEN 'fid' THEN 'FID' WHEN 'cls' THEN 'CLS'
               WHEN 'inp' THEN 'INP' WHEN 'ttfb' THEN 'TTFB'
               WHEN 'first_visit' THEN 'first_visit' WHEN 'purchase' THEN 'purchase'
           END AS matches
    FROM hits
)
SELECT source, event_name, matches, count(*) AS n_rows
FROM named
WHERE event_name IS NULL
   OR (event_name NOT IN ('LCP', 'FID', 'CLS', 'INP', 'TTFB', 'first_visit', 'purchase') AND matches IS NOT NULL)
GROUP BY source, event_name, matches
