WITH
{{_warehouse_rows}},
cells AS (
  SELECT vintage_date, fico_band, seasoning_month, count(DISTINCT loan_id) AS loan_count,
         sum(loan_amount) AS total_principal, coalesce(sum(outstanding_balance), 0.0) AS total_balance,
         sum(charge_off_amount) AS total_charge_off
  FROM wrows GROUP BY 1, 2, 3
),
run AS (
  SELECT *,
         sum(total_charge_off) OVER (PARTITION BY vintage_date, fico_band ORDER BY seasoning_month
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_charge_off,
         first_value(total_principal) OVER (PARTITION BY vintage_date, fico_band ORDER BY seasoning_month
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS initial_principal
  FROM cells
)
SELECT vintage_date, fico_band, seasoning_month, loan_count, total_principal, total_balance, total_charge_off,
       CASE WHEN total_balance > 0 THEN total_charge_off / total_balance ELSE 0.0 END AS charge_off_rate,
       cumulative_charge_off, initial_principal,
       CASE WHEN initial_principal > 0 THEN cumulative_charge_off / initial_principal ELSE 0.0 END AS cgco
FROM run
