WITH
{{_clean_panel}},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY vintage_date, fico_band, loan_id ORDER BY seasoning_month) AS own,
         min(seasoning_month) OVER (PARTITION BY vintage_date, fico_band) AS first_month
  FROM clean_panel
),
sums AS (
  SELECT vintage_date, fico_band, sum(charge_off_amount) AS charge_off,
         sum(loan_amount) FILTER (seasoning_month = first_month) AS first_month_principal,
         sum(loan_amount) FILTER (own = 1) AS originated_principal, sum(loan_amount) AS loan_month_principal,
         count(DISTINCT loan_id) FILTER (charge_off_flag = 1) AS default_loans, count(*) FILTER (charge_off_flag = 1) AS flag_rows
  FROM ranked GROUP BY vintage_date, fico_band
)
SELECT vintage_date, fico_band, charge_off, first_month_principal, originated_principal, loan_month_principal,
       charge_off / first_month_principal AS cgco_first_month, charge_off / originated_principal AS cgco_originated,
       charge_off / loan_month_principal AS cgco_loan_months, default_loans, flag_rows
FROM sums
