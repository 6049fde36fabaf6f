WITH
{{_best_curve}},
plan_h AS (SELECT 'x' AS scen, vintage_date, fico_band, loan_amount AS p, 60 AS h FROM origination_plan),
{{_band_rows}},
v AS (
  SELECT vintage_date, seasoning_month, sum(principal) AS principal, sum(balance) AS balance,
         sum(loss) AS loss, sum(cum_loss) AS cum_loss
  FROM band_rows GROUP BY vintage_date, seasoning_month
)
SELECT vintage_date, seasoning_month, CAST(vintage_date + to_months(seasoning_month) AS DATE) AS report_date,
       principal, balance, loss, cum_loss,
       CASE WHEN balance > 0 THEN loss / balance END AS rate,
       CASE WHEN principal <> 0 THEN cum_loss / principal END AS cgco
FROM v
