-- Top three browsers by hits per property and day.
WITH hits AS (
    SELECT *, 'daily' AS source FROM export_events
    UNION ALL
    SELECT *, 'intraday' AS source FROM intraday_events
),
totals AS (SELECT property_id, event_date, count(*) AS day_rows FROM hits GROUP BY ALL),
per_user AS (
    SELECT property_id, event_date, user_pseudo_id, count(*) AS n_rows
    FROM hits WHERE user_pseudo_id IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY property_id, event_date ORDER BY n_rows DESC, user_pseudo_id ASC) AS rank
    FROM per_user
)
SELECT r.property_id, r.event_date, r.rank::INTEGER AS rank, r.user_pseudo_id, r.n_rows,
       r.n_rows / t.day_rows AS share
FROM ranked AS r JOIN totals AS t USING (property_id, event_date)
WHERE r.rank <= 3
