-- One row per (property, session, metric id) of tracked hits with a session.
WITH hits AS (
    SELECT *, 'daily' AS source FROM export_events
    UNION ALL
    SELECT *, 'intraday' AS source FROM intraday_events
),
tracked AS (
    SELECT
        property_id, table_suffix, event_name,
        make_timestamp(event_timestamp) AS event_timestamp,
        user_pseudo_id,
        list_filter(event_params, lambda e: e.key = 'ga_session_id')[1].value.int_value AS ga_session_id,
        list_filter(event_params, lambda e: e.key = 'metric_id')[1].value.string_value AS metric_id,
        list_filter(event_params, lambda e: e.key = 'page_location')[1].value.string_value AS page_location,
        list_filter(event_params, lambda e: e.key = 'debug_target')[1].value.string_value AS debug_target,
        coalesce(list_filter(event_params, lambda e: e.key = 'metric_value')[1].value.double_value,
                 list_filter(event_params, lambda e: e.key = 'metric_value')[1].value.int_value) AS metric_value,
        coalesce(list_filter(event_params, lambda e: e.key = 'session_engaged')[1].value.double_value,
                 list_filter(event_params, lambda e: e.key = 'session_engaged')[1].value.int_value,
                 CAST(list_filter(event_params, lambda e: e.key = 'session_engaged')[1].value.string_value AS DECIMAL(38, 9)))::DOUBLE AS session_engaged,
        geo.country AS country,
        device.category AS device_category,
        device.operating_system AS device_os,
        traffic_source.medium AS traffic_medium,
        traffic_source.name AS traffic_name,
        traffic_source.source AS traffic_source,
        ecommerce.purchase_revenue AS purchase_revenue
    FROM hits
    WHERE event_name IN ('LCP', 'FID', 'CLS', 'INP', 'TTFB', 'first_visit', 'purchase')
),
groups AS (
    SELECT property_id, ga_session_id, metric_id,
           min(event_name) AS event_name, count(*) AS n_reports,
           min(event_timestamp) AS first_timestamp, max(event_timestamp) AS last_timestamp,
           max(metric_value) AS metric_value, max(session_engaged) AS session_engaged,
           sum(purchase_revenue) AS session_revenue
    FROM tracked
    WHERE ga_session_id IS NOT NULL
    GROUP BY property_id, ga_session_id, metric_id
)
SELECT * FROM groups
