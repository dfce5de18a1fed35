-- Purchases with one transaction id sent at two or more times.
WITH hits AS (
    SELECT *, 'daily' AS source FROM export_events
    UNION ALL
    SELECT *, 'intraday' AS source FROM intraday_events
)
SELECT property_id, ecommerce.transaction_id AS transaction_id, count(*) AS n_rows,
       count(DISTINCT event_timestamp) AS n_times,
       min(ecommerce.purchase_revenue) AS min_revenue, max(ecommerce.purchase_revenue) AS max_revenue
FROM hits
WHERE event_name = 'purchase' AND ecommerce.transaction_id IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT event_timestamp) >= 2
