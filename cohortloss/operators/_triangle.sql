-- Common-table expression: the vintage triangle over clean_panel.
tri_cells AS (
  SELECT vintage_date, fico_band, seasoning_month,
         min(report_date) AS report_date,
         count(*) AS loan_count,
         sum(loan_amount) AS total_principal,
         coalesce(sum(outstanding_balance), 0.0) AS total_balance,
         coalesce(sum(charge_off_amount), 0.0) AS total_charge_off
  FROM clean_panel
  GROUP BY vintage_date, fico_band, seasoning_month
),
tri_run AS (
  SELECT *,
         sum(total_charge_off) OVER (PARTITION BY vintage_date, fico_band ORDER BY seasoning_month
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_charge_off,
         first_value(total_principal) OVER (PARTITION BY vintage_date, fico_band ORDER BY seasoning_month
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS initial_principal
  FROM tri_cells
),
triangle AS (
  SELECT vintage_date, fico_band, seasoning_month, report_date,
         CASE fico_band WHEN '600-649' THEN 5 WHEN '650-699' THEN 4 WHEN '700-749' THEN 3
                        WHEN '750-799' THEN 2 WHEN '800+' THEN 1 END AS risk_grade,
         loan_count, total_principal, total_balance, total_charge_off,
         CASE WHEN total_balance > 0 THEN total_charge_off / total_balance END AS charge_off_rate,
         cumulative_charge_off,
         CASE WHEN initial_principal > 0 THEN cumulative_charge_off / initial_principal END AS cgco,
         total_principal / loan_count AS avg_loan_size,
         initial_principal
  FROM tri_run
)
