-- Daily-shard hits stored in a shard other than their own day.
SELECT property_id, event_date, table_suffix,
       date_diff('day', strptime(event_date, '%Y%m%d')::DATE, strptime(table_suffix, '%Y%m%d')::DATE)::INTEGER AS lag_days,
       count(*) AS n_rows
FROM export_events
WHERE table_suffix <> event_date
GROUP BY property_id, event_date, table_suffix
