-- Elements blamed most often for poor measurements.
WITH {summary},
c AS (
    SELECT property_id, metric_name, debug_target,
           count(*) FILTER (WHERE raw > poor_above) AS n_poor, count(*) AS n_rated
    FROM valued WHERE debug_target IS NOT NULL GROUP BY ALL
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY property_id, metric_name ORDER BY n_poor DESC, debug_target ASC) AS rank
    FROM c WHERE n_poor >= 1
)
SELECT property_id, metric_name, rank::INTEGER AS rank, debug_target, n_poor, n_rated FROM r WHERE rank <= 10
