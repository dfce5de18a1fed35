-- Page loads with the largest value of each metric measured between them and the next load.
WITH hits AS (
    SELECT * FROM export_events
    UNION ALL
    SELECT * FROM intraday_events
),
rows AS (
    SELECT property_id, user_pseudo_id, event_name, event_timestamp,
           list_filter(event_params, lambda e: e.key = 'ga_session_id' AND e.value.int_value IS NOT NULL)[1].value.int_value AS ga_session_id,
           list_filter(event_params, lambda e: e.key = 'page_location' AND e.value.string_value IS NOT NULL)[1].value.string_value AS page_location,
           list_filter(event_params, lambda e: e.key = 'metric_id' AND e.value.string_value IS NOT NULL)[1].value.string_value AS metric_id,
           list_filter(event_params, lambda e: e.key = 'metric_value')[1].value AS v
    FROM hits
),
usable AS (
    SELECT *, coalesce(metric_id, 'alone ' || row_number() OVER ()) AS measurement, coalesce(v.double_value, v.int_value::DOUBLE) AS value
    FROM rows WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL AND page_location IS NOT NULL
),
loads AS (
    SELECT DISTINCT property_id, user_pseudo_id, ga_session_id, page_location, event_timestamp AS t FROM usable WHERE event_name = 'page_view'
),
measured AS (
    SELECT property_id, user_pseudo_id, ga_session_id, page_location, event_name, measurement, min(event_timestamp) AS t, max(value) AS value
    FROM usable WHERE event_name IN ('LCP', 'FID', 'CLS', 'INP', 'TTFB') GROUP BY ALL
),
matched AS (
    SELECT m.*, l.t AS load FROM measured m ASOF JOIN loads l
      ON m.property_id = l.property_id AND m.user_pseudo_id = l.user_pseudo_id AND m.ga_session_id = l.ga_session_id AND m.page_location = l.page_location AND m.t >= l.t
)
SELECT l.property_id, l.user_pseudo_id, l.ga_session_id, l.page_location, make_timestamp(l.t) AS loaded_at,
       max(value) FILTER (event_name = 'TTFB') AS ttfb, max(value) FILTER (event_name = 'LCP') AS lcp, max(value) FILTER (event_name = 'FID') AS fid,
       max(value) FILTER (event_name = 'INP') AS inp, max(value) FILTER (event_name = 'CLS') AS cls
FROM loads l LEFT JOIN matched m
  ON m.property_id = l.property_id AND m.user_pseudo_id = l.user_pseudo_id AND m.ga_session_id = l.ga_session_id AND m.page_location = l.page_location AND m.load = l.t
GROUP BY ALL
