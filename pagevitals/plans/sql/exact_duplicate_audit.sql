-- Exact copies of rows within each shard.
WITH hits AS (
    SELECT *, 'daily' AS source FROM export_events
    UNION ALL
    SELECT *, 'intraday' AS source FROM intraday_events
)
SELECT source, table_suffix, count(*) AS n_rows,
       count(DISTINCT hits) AS n_distinct,
       count(*) - count(DISTINCT hits) AS n_extra
FROM (SELECT source, table_suffix, hits FROM hits) AS t(source, table_suffix, hits)
GROUP BY source, table_suffix
