-- Browsers with a first_visit that day against all active browsers.
WITH hits AS (
    SELECT *, 'daily' AS source FROM export_events
    UNION ALL
    SELECT *, 'intraday' AS source FROM intraday_events
)
SELECT property_id, event_date,
       count(DISTINCT user_pseudo_id) AS n_users,
       count(DISTINCT user_pseudo_id) FILTER (WHERE event_name = 'first_visit') AS n_new,
       count(DISTINCT user_pseudo_id) - count(DISTINCT user_pseudo_id) FILTER (WHERE event_name = 'first_visit') AS n_returning,
       (count(DISTINCT user_pseudo_id) FILTER (WHERE event_name = 'first_visit')) / count(DISTINCT user_pseudo_id) AS new_share
FROM hits
WHERE user_pseudo_id IS NOT NULL
GROUP BY property_id, event_date
