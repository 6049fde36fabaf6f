WITH
{{_clean_panel}},
per_loan AS (
  SELECT fico_band, loan_id, count(*) AS n, arg_min_null(loan_amount, seasoning_month) AS principal
  FROM clean_panel GROUP BY fico_band, loan_id
),
cells AS (
  SELECT fico_band, CAST(sum(n) AS BIGINT) AS row_count, sum(principal) AS loan_principal
  FROM per_loan GROUP BY fico_band
)
SELECT fico_band, row_count, row_count / sum(row_count) OVER () AS row_share, loan_principal,
       CASE WHEN sum(loan_principal) OVER () > 0 THEN loan_principal / sum(loan_principal) OVER () END AS principal_share
FROM cells
