WITH
{{_warehouse_rows}},
cells AS (
  SELECT vintage_date, fico_band, count(DISTINCT loan_id) AS loan_count, sum(loan_amount) AS total_exposure
  FROM wrows GROUP BY 1, 2
),
v AS (
  SELECT vintage_date, sum(loan_amount) AS vintage_exposure, count(DISTINCT loan_id) AS vintage_loans
  FROM wrows GROUP BY 1
)
SELECT c.vintage_date, fico_band, loan_count, total_exposure, vintage_exposure, vintage_loans,
       CASE WHEN vintage_exposure > 0 THEN total_exposure / vintage_exposure ELSE 0.0 END AS amount_pct,
       CASE WHEN vintage_loans > 0 THEN loan_count / vintage_loans ELSE 0.0 END AS count_pct
FROM cells c JOIN v ON c.vintage_date = v.vintage_date
