-- Rows holding a key (NULL counting as one key) two or more times.
WITH hits AS (
    SELECT *, 'daily' AS source FROM export_events
    UNION ALL
    SELECT *, 'intraday' AS source FROM intraday_events
),
per_row AS (
    SELECT source, event_name, rid, key, count(*) AS n
    FROM (
        SELECT source, event_name, row_number() OVER () AS rid, unnest(event_params).key AS key
        FROM hits
    )
    GROUP BY source, event_name, rid, key
)
SELECT source, event_name, key, count(*) AS n_rows, sum(n)::BIGINT AS n_entries
FROM per_row
WHERE n >= 2
GROUP BY source, event_name, key
