WITH
{{_clean_panel}},
cells AS (
  SELECT vintage_date, product, fico_band, seasoning_month, count(*) AS loan_count, sum(loan_amount) AS total_principal,
         coalesce(sum(outstanding_balance), 0.0) AS total_balance, coalesce(sum(charge_off_amount), 0.0) AS total_charge_off
  FROM clean_panel GROUP BY ALL
),
originated AS (
  SELECT vintage_date, product, fico_band, sum(loan_amount) AS originated_principal
  FROM (SELECT vintage_date, product, fico_band, loan_id, arg_min(loan_amount, seasoning_month) AS loan_amount FROM clean_panel GROUP BY ALL) GROUP BY ALL
),
running AS (
  SELECT *, sum(total_charge_off) OVER w AS cumulative_charge_off, first_value(total_principal) OVER w AS initial
  FROM cells WINDOW w AS (PARTITION BY vintage_date, product, fico_band ORDER BY seasoning_month)
)
SELECT vintage_date, product, fico_band, seasoning_month, loan_count, total_principal, total_balance, total_charge_off,
       CASE WHEN total_balance > 0 THEN total_charge_off / total_balance END AS charge_off_rate, cumulative_charge_off,
       CASE WHEN initial > 0 THEN cumulative_charge_off / initial END AS cgco, originated_principal,
       CASE WHEN originated_principal > 0 THEN cumulative_charge_off / originated_principal END AS cgco_originated
FROM running JOIN originated USING (vintage_date, product, fico_band)
