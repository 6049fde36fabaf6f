WITH
{{_clean_panel}},
per_loan AS (
  SELECT vintage_date, fico_band, loan_id, arg_min_null(loan_amount, seasoning_month) AS principal,
         sum(CASE WHEN seasoning_month <= 72 THEN charge_off_amount END) AS through
  FROM clean_panel GROUP BY vintage_date, fico_band, loan_id
)
SELECT vintage_date, fico_band, count(*) AS loan_count, sum(principal) AS total_principal,
       coalesce(sum(through), 0.0) AS charge_off_through,
       CASE WHEN sum(principal) > 0 THEN coalesce(sum(through), 0.0) / sum(principal) ELSE 0.0 END AS cgco_through
FROM per_loan GROUP BY vintage_date, fico_band
