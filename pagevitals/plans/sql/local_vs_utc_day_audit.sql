-- Hits whose event_date differs from the UTC or the site's local day.
WITH hits AS (
    SELECT *, 'daily' AS source FROM export_events
    UNION ALL
    SELECT *, 'intraday' AS source FROM intraday_events
)
SELECT h.property_id,
       count(*) FILTER (WHERE s.property_id IS NOT NULL) AS n_rows,
       count(*) FILTER (WHERE s.property_id IS NOT NULL AND strftime(make_timestamp(h.event_timestamp), '%Y%m%d') <> h.event_date) AS n_utc_differs,
       count(*) FILTER (WHERE s.property_id IS NOT NULL AND strftime(make_timestamp(h.event_timestamp + s.utc_offset_minutes::BIGINT * 60000000), '%Y%m%d') <> h.event_date) AS n_mismatch,
       count(*) FILTER (WHERE s.property_id IS NULL) AS n_unknown_property
FROM hits AS h LEFT JOIN site_properties AS s ON s.property_id = h.property_id
GROUP BY h.property_id
