WITH ranked AS (SELECT * FROM {{result ranked_scores}} WHERE score_name = 'ext_source_2')
SELECT fold, point_no, score AS threshold, tp + fp AS n_flagged, tp, tp / (tp + fp) AS precision,
    tp / nullif(hits, 0) AS recall
FROM ranked
UNION SELECT fold, 0, NULL, 0, 0, 1, 0 FROM ranked
