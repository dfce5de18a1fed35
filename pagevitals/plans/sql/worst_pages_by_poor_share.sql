-- The twenty pages with the largest share of poor measurements among those with at least 50 rated ones.
WITH {summary},
c AS (
    SELECT property_id, metric_name, page_path, count(*) AS n_rated, count(*) FILTER (WHERE raw > poor_above) AS n_poor
    FROM valued WHERE page_path IS NOT NULL GROUP BY ALL
),
r AS (
    SELECT *, n_poor / n_rated AS poor_share,
           row_number() OVER (PARTITION BY property_id, metric_name ORDER BY n_poor / n_rated DESC, n_rated DESC, page_path ASC) AS rank
    FROM c WHERE n_rated >= 50
)
SELECT property_id, metric_name, rank::INTEGER AS rank, page_path, n_rated, n_poor, poor_share FROM r WHERE rank <= 20
