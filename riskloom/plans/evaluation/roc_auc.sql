SELECT score_name, fold, hits::BIGINT AS n_positive, misses::BIGINT AS n_negative,
    avg(tp - tied_hits / 2) FILTER (hit = 0) / nullif(hits, 0) AS auc
FROM {{result ranked_scores}} GROUP BY score_name, fold, hits, misses
