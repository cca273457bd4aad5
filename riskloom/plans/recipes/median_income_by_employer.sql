SELECT organization_type, count(*) AS n_rows, median(amt_income_total) AS median_income
FROM {{result all_applications}} WHERE organization_type IS NOT NULL GROUP BY ALL
