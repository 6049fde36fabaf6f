WITH
{{_clean_panel}},
qcells AS (
  SELECT CAST(date_trunc('quarter', vintage_date) AS DATE) AS vintage_date, fico_band, seasoning_month,
         sum(loan_amount) AS total_principal, coalesce(sum(charge_off_amount), 0.0) AS total_charge_off
  FROM clean_panel GROUP BY 1, 2, 3
),
qrun AS (
  SELECT *,
         sum(total_charge_off) OVER (PARTITION BY vintage_date, fico_band ORDER BY seasoning_month
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         first_value(total_principal) OVER (PARTITION BY vintage_date, fico_band ORDER BY seasoning_month
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS init
  FROM qcells
),
qtri AS (SELECT *, CASE WHEN init > 0 THEN cum / init END AS cgco FROM qrun),
cells AS (
  SELECT vintage_date, fico_band, arg_max_null(cgco, seasoning_month) AS last_cgco,
         max(CASE WHEN seasoning_month = 72 THEN cgco END) AS cgco_72,
         CAST(floor(date_diff('day', vintage_date, DATE '2024-12-01') / 30) AS INTEGER) AS age
  FROM qtri GROUP BY vintage_date, fico_band
)
SELECT vintage_date AS vintage_quarter, fico_band, age,
       CASE WHEN age >= 96 THEN 'actual' WHEN age >= 72 THEN 'adjusted' ELSE 'immature' END AS method,
       CASE WHEN age >= 96 THEN last_cgco WHEN age >= 72 THEN cgco_72 + 0.01 END AS mature_cgco
FROM cells
