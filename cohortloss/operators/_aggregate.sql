agg_cells AS (
  SELECT vintage_date, seasoning_month, sum(loan_count) AS loan_count,
         sum(total_principal) AS total_principal, sum(total_balance) AS total_balance,
         sum(total_charge_off) AS total_charge_off
  FROM triangle GROUP BY vintage_date, seasoning_month
),
agg_run AS (
  SELECT *,
         sum(total_charge_off) OVER (PARTITION BY vintage_date ORDER BY seasoning_month
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_charge_off,
         first_value(total_principal) OVER (PARTITION BY vintage_date ORDER BY seasoning_month
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS initial_principal
  FROM agg_cells
),
aggregate AS (
  SELECT vintage_date, seasoning_month, loan_count, total_principal, total_balance, total_charge_off,
         CASE WHEN total_balance > 0 THEN total_charge_off / total_balance END AS charge_off_rate,
         cumulative_charge_off,
         CASE WHEN initial_principal > 0 THEN cumulative_charge_off / initial_principal END AS cgco
  FROM agg_run
)
