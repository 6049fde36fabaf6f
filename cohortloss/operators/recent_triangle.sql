WITH
{{_warehouse_rows}},
cells AS (
  SELECT vintage_date, fico_band, seasoning_month, sum(loan_amount) AS total_principal,
         sum(charge_off_amount) AS total_charge_off
  FROM wrows WHERE vintage_date >= DATE '2019-12-01' GROUP BY 1, 2, 3
),
run AS (
  SELECT *,
         sum(total_charge_off) OVER (PARTITION BY vintage_date, fico_band ORDER BY seasoning_month
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_charge_off,
         first_value(total_principal) OVER (PARTITION BY vintage_date, fico_band ORDER BY seasoning_month
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS initial_principal
  FROM cells
)
SELECT vintage_date, fico_band, seasoning_month, total_principal, total_charge_off, cumulative_charge_off,
       initial_principal,
       CASE WHEN initial_principal > 0 THEN cumulative_charge_off / initial_principal ELSE 0.0 END AS cgco
FROM run
