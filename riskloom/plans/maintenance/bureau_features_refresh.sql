WITH credits AS {{result bureau_upsert}}, touched AS (
    SELECT sk_id_curr FROM credits WHERE outcome <> 'kept'
    UNION SELECT sk_id_curr FROM bureau WHERE sk_id_bureau IN (SELECT sk_id_bureau FROM bureau_updates)
)
SELECT *, sk_id_curr IN (SELECT sk_id_curr FROM touched) AS refreshed FROM {{result credit_segment_statistics}}
