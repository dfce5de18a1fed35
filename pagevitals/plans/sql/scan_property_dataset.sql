-- Every hit of the smallest tracked property.
WITH hits AS (
    SELECT *, 'daily' AS source FROM export_events
    UNION ALL
    SELECT *, 'intraday' AS source FROM intraday_events
)
SELECT source, table_suffix, event_timestamp, event_name, user_pseudo_id
FROM hits
WHERE property_id = (SELECT min(property_id) FROM site_properties)
