-- Every scored row in its own fold and in fold 0, with the counts of the rows that score at most as much.
WITH scored AS (
    SELECT score_name, score, (target = 1)::INT AS hit, unnest([0, (sk_id_curr % 5 + 5) % 5 + 1])::INT AS fold
    FROM {{table application_train}} UNPIVOT (score FOR score_name IN (ext_source_1, ext_source_2, ext_source_3))
)
SELECT *, sum(hit) OVER so_far::BIGINT AS tp, sum(1 - hit) OVER so_far::BIGINT AS fp,
    sum(hit) OVER (PARTITION BY score_name, fold, score) AS tied_hits, dense_rank() OVER so_far AS point_no,
    sum(hit) OVER whole AS hits, sum(1 - hit) OVER whole AS misses
FROM scored
WINDOW whole AS (PARTITION BY score_name, fold), so_far AS (PARTITION BY score_name, fold ORDER BY score)
