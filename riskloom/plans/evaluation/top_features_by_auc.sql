WITH cells AS (
    SELECT column_name AS feature, ((sk_id_curr % 5 + 5) % 5 + 1)::INT AS fold, target = 1 AS hit, value
    FROM {{result numeric_cells}}
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature, fold ORDER BY value DESC)
        + (count(*) OVER (PARTITION BY feature, fold, value) - 1) / 2 AS mid_rank
    FROM cells WHERE value IS NOT NULL
), measured AS (
    SELECT feature, fold,
        (avg(mid_rank) FILTER (hit) - (count(*) FILTER (hit) + 1) / 2) / nullif(count(*) FILTER (NOT hit), 0) AS auc
    FROM ranked GROUP BY ALL
), importances AS (
    SELECT feature, fold, coalesce(abs(auc - 0.5), 0) AS importance,
        avg(importance) OVER (PARTITION BY feature) AS mean_importance
    FROM (SELECT feature, unnest([1, 2, 3, 4, 5]) AS fold FROM (SELECT DISTINCT feature FROM cells))
    LEFT JOIN measured USING (feature, fold)
)
SELECT *, dense_rank() OVER (ORDER BY round(mean_importance, 9) DESC, feature)::INT AS feature_rank
FROM importances QUALIFY feature_rank <= 50
