-- Revenue per day counting each transaction once, on the day of its earliest row.
WITH hits AS (
    SELECT *, 'daily' AS source FROM export_events
    UNION ALL
    SELECT *, 'intraday' AS source FROM intraday_events
),
p AS (SELECT * FROM hits WHERE event_name = 'purchase'),
txn AS (
    SELECT property_id, ecommerce.transaction_id AS t,
           arg_min(event_date, (event_timestamp, event_date)) AS event_date,
           max(ecommerce.purchase_revenue) AS rev
    FROM p WHERE ecommerce.transaction_id IS NOT NULL
    GROUP BY ALL
),
per_day AS (SELECT property_id, event_date, count(*) AS n, sum(rev) AS revenue FROM txn GROUP BY ALL),
days AS (
    SELECT property_id, event_date, count(*) FILTER (WHERE ecommerce.transaction_id IS NULL) AS n_unidentified
    FROM p GROUP BY ALL
)
SELECT d.property_id, d.event_date, coalesce(x.n, 0) AS n_transactions, coalesce(x.revenue, 0.0) AS revenue, d.n_unidentified
FROM days AS d LEFT JOIN per_day AS x USING (property_id, event_date)
