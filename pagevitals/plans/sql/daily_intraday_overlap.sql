-- Intraday hits whose identity also occurs in a daily shard of the same property.
WITH intra AS (
    SELECT *, replace(table_suffix, 'intraday_', '') AS day FROM intraday_events
),
shared AS (
    SELECT i.property_id, i.day, count(*) AS n_shared
    FROM intra AS i
    WHERE EXISTS (
        SELECT 1 FROM export_events AS d
        WHERE d.property_id IS NOT DISTINCT FROM i.property_id
          AND d.event_timestamp IS NOT DISTINCT FROM i.event_timestamp
          AND d.event_name IS NOT DISTINCT FROM i.event_name
          AND d.user_pseudo_id IS NOT DISTINCT FROM i.user_pseudo_id
          AND d.event_params IS NOT DISTINCT FROM i.event_params
    )
    GROUP BY i.property_id, i.day
),
daily AS (
    SELECT property_id, table_suffix AS day, count(*) AS n_daily FROM export_events GROUP BY ALL
)
SELECT i.property_id, i.day, count(*) AS n_intraday,
       coalesce(any_value(d.n_daily), 0) AS n_daily,
       coalesce(any_value(s.n_shared), 0) AS n_shared
FROM intra AS i
LEFT JOIN daily AS d ON d.property_id = i.property_id AND d.day = i.day
LEFT JOIN shared AS s ON s.property_id = i.property_id AND s.day = i.day
GROUP BY i.property_id, i.day
