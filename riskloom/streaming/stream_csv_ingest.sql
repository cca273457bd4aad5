SELECT file_name, count(*) - count(verdict) AS n_skipped, count(*) FILTER (verdict = 'ok') AS n_accepted,
    count(*) FILTER (verdict <> 'ok') AS n_rejected, coalesce(sum(amt_credit_sum), 0) AS credit_total
FROM bureau_csv_lines LEFT JOIN {{result csv_ingest}} USING (line_id) GROUP BY ALL
