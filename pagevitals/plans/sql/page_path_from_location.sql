-- Distinct page URLs and the text before their first '?'.
WITH hits AS (
    SELECT *, 'daily' AS source FROM export_events
    UNION ALL
    SELECT *, 'intraday' AS source FROM intraday_events
)
SELECT DISTINCT e.value.string_value AS page_location,
       nullif(regexp_extract(e.value.string_value, '^[^?]*'), '') AS page_path
FROM (SELECT unnest(event_params) AS e FROM hits)
WHERE e.key = 'page_location' AND e.value.string_value IS NOT NULL
