-- Sessions keyed by browser and int-slot client session id.
WITH hits AS (
    SELECT *, 'daily' AS source FROM export_events
    UNION ALL
    SELECT *, 'intraday' AS source FROM intraday_events
),
rows AS (
    SELECT *, list_filter(event_params, lambda e: e.key = 'ga_session_id' AND e.value.int_value IS NOT NULL)[1].value.int_value AS sid,
           list_filter(event_params, lambda e: e.key = 'session_engaged')[1].value AS se
    FROM hits
)
SELECT property_id, user_pseudo_id, sid AS ga_session_id,
       make_timestamp(min(event_timestamp)) AS started_at,
       make_timestamp(max(event_timestamp)) AS ended_at,
       count(*) AS n_events,
       count(*) FILTER (WHERE event_name = 'page_view') AS n_page_views,
       coalesce(bool_or(event_name = 'first_visit'), false) AS has_first_visit,
       count(*) FILTER (WHERE event_name = 'purchase') AS n_purchases,
       sum(ecommerce.purchase_revenue) AS revenue,
       coalesce(bool_or(coalesce(se.double_value, se.int_value, TRY_CAST(trim(se.string_value) AS DECIMAL(38, 9))) > 0), false) AS engaged
FROM rows
WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL
GROUP BY property_id, user_pseudo_id, sid
