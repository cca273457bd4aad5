WITH ranked AS (
    SELECT column_name, category, target = 1 AS hit,
        rank() OVER (PARTITION BY column_name, category ORDER BY ext_source_2 DESC)
            + (count(*) OVER (PARTITION BY column_name, category, ext_source_2) - 1) / 2 AS mid_rank
    FROM {{result application_cells}} WHERE origin = 'train' AND ext_source_2 IS NOT NULL
)
SELECT column_name, category, count(*) FILTER (hit) AS n_positive, count(*) FILTER (NOT hit) AS n_negative,
    (avg(mid_rank) FILTER (hit) - (n_positive + 1) / 2) / nullif(n_negative, 0) AS auc
FROM ranked GROUP BY column_name, category
