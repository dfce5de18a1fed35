-- Hits with no session key, only a text session id, or a usable int one.
WITH hits AS (
    SELECT *, 'daily' AS source FROM export_events
    UNION ALL
    SELECT *, 'intraday' AS source FROM intraday_events
),
s AS (
    SELECT property_id, source, table_suffix,
           list_filter(coalesce(event_params, []), lambda e: e.key = 'ga_session_id') AS ids
    FROM hits
)
SELECT property_id, source, table_suffix,
       count(*) AS n_rows,
       count(*) FILTER (WHERE len(ids) = 0) AS n_no_session,
       count(*) FILTER (WHERE len(ids) > 0
                          AND len(list_filter(ids, lambda e: e.value.int_value IS NOT NULL)) = 0
                          AND len(list_filter(ids, lambda e: e.value.string_value IS NOT NULL)) > 0) AS n_text_session,
       count(*) FILTER (WHERE len(list_filter(ids, lambda e: e.value.int_value IS NOT NULL)) > 0) AS n_usable
FROM s
GROUP BY property_id, source, table_suffix
