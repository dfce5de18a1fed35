-- The summary of all properties, and its measurements with their thresholds.
hits AS (
    SELECT * FROM export_events
    UNION ALL
    SELECT * FROM intraday_events
),
tracked AS (
    SELECT
        property_id, event_name, event_timestamp, user_pseudo_id,
        geo.country AS country, device.category AS device_category, device.operating_system AS device_os,
        traffic_source.medium AS traffic_medium, traffic_source.name AS traffic_name, traffic_source.source AS traffic_source,
        ecommerce.purchase_revenue AS purchase_revenue,
        list_filter(event_params, lambda e: e.key = 'ga_session_id')[1].value.int_value AS ga_session_id,
        list_filter(event_params, lambda e: e.key = 'metric_id')[1].value.string_value AS metric_id,
        list_filter(event_params, lambda e: e.key = 'page_location')[1].value.string_value AS page_location,
        list_filter(event_params, lambda e: e.key = 'debug_target')[1].value.string_value AS debug_target,
        list_filter(event_params, lambda e: e.key = 'metric_value')[1].value AS mv,
        list_filter(event_params, lambda e: e.key = 'session_engaged')[1].value AS se
    FROM hits
    WHERE event_name IN ('LCP', 'FID', 'CLS', 'INP', 'TTFB', 'first_visit', 'purchase')
      AND property_id IN (SELECT property_id FROM site_properties)
),
groups AS (
    SELECT property_id, ga_session_id, metric_id,
        min(event_name) AS event_name, min(country) AS country, min(device_category) AS device_category,
        min(device_os) AS device_os, min(traffic_medium) AS traffic_medium, min(traffic_name) AS traffic_name,
        min(traffic_source) AS traffic_source,
        min(nullif(regexp_extract(page_location, '^[^?]*'), '')) AS page_path,
        min(debug_target) AS debug_target, max(event_timestamp) AS ts,
        max(coalesce(mv.double_value, mv.int_value)) AS metric_value,
        min(user_pseudo_id) AS user_pseudo_id, sum(purchase_revenue) AS session_revenue,
        max(coalesce(se.double_value, se.int_value, CAST(se.string_value AS DECIMAL(38, 9)))) AS session_engaged
    FROM tracked WHERE ga_session_id IS NOT NULL
    GROUP BY property_id, ga_session_id, metric_id
),
labelled AS (
    SELECT *, bool_or(event_name = 'first_visit') OVER s AS fv, max(session_engaged) OVER s AS eng
    FROM groups
    WINDOW s AS (PARTITION BY property_id, ga_session_id)
),
summary AS (
    SELECT property_id, ga_session_id,
        CASE WHEN fv THEN 'New user' ELSE 'Returning user' END AS user_type,
        CASE WHEN coalesce(eng > 0, false) THEN 'Engaged' ELSE 'Not engaged' END AS session_engagement,
        country, device_category, device_os, traffic_medium, traffic_name, traffic_source, page_path, debug_target,
        make_timestamp(ts) AS event_timestamp, metric_id,
        CASE WHEN event_name = 'LCP' THEN metric_value / 1000 ELSE metric_value END AS metric_value,
        user_pseudo_id, session_revenue, event_name AS metric_name,
        strftime(make_timestamp(ts), '%Y%m%d') AS event_date,
        make_timestamp(ts)::DATE AS event_day
    FROM labelled
    WHERE event_name IN ('LCP', 'FID', 'CLS', 'INP', 'TTFB')
),
valued AS (
    SELECT s.*, CASE WHEN metric_name = 'LCP' THEN metric_value * 1000 ELSE metric_value END AS raw,
           t.good_max, t.poor_above
    FROM summary AS s LEFT JOIN vital_thresholds AS t USING (metric_name)
    WHERE metric_value IS NOT NULL
)
