-- Every parameter entry, counted per source, event name and key.
WITH hits AS (
    SELECT *, 'daily' AS source FROM export_events
    UNION ALL
    SELECT *, 'intraday' AS source FROM intraday_events
),
entries AS (
    SELECT source, event_name, rid, e.key AS key, e.value AS v,
           row_number() OVER (PARTITION BY rid, e.key ORDER BY pos) AS occurrence
    FROM (
        SELECT source, event_name, row_number() OVER () AS rid,
               unnest(event_params) AS e, generate_subscripts(event_params, 1) AS pos
        FROM hits
    )
)
SELECT source, event_name, key,
       count(*) AS n_entries,
       count(v.string_value) AS n_string,
       count(v.int_value) AS n_int,
       count(v.float_value) AS n_float,
       count(v.double_value) AS n_double,
       count(*) FILTER (WHERE v IS NULL OR (v.string_value IS NULL AND v.int_value IS NULL AND v.float_value IS NULL AND v.double_value IS NULL)) AS n_empty,
       count(*) FILTER (WHERE occurrence = 1) AS n_rows
FROM entries
GROUP BY source, event_name, key
