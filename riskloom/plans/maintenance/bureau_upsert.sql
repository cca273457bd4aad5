WITH winners AS (
    SELECT * EXCLUDE reported_at FROM {{table bureau_updates}}
    QUALIFY row_number() OVER (PARTITION BY sk_id_bureau ORDER BY reported_at DESC, update_id DESC) = 1
)
SELECT *, NULL::BIGINT AS update_id, 'kept' AS outcome
FROM {{table bureau}} ANTI JOIN winners USING (sk_id_bureau)
UNION ALL BY NAME
SELECT *, if(sk_id_bureau IN (SELECT sk_id_bureau FROM bureau), 'updated', 'inserted') AS outcome FROM winners
