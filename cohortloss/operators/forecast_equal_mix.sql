WITH
{{_clean_panel}},
{{_best_curve}},
covered AS (SELECT DISTINCT fico_band FROM clean_panel WHERE fico_band IN (SELECT fico_band FROM best_curve)),
plan_h AS (
  SELECT 'x' AS scen, DATE '2025-01-01' AS vintage_date, fico_band,
         100000000.0 / (SELECT count(*) FROM covered) AS p, 60 AS h
  FROM covered
),
{{_band_rows}},
v AS (
  SELECT seasoning_month, sum(principal) AS principal, sum(balance) AS balance, sum(loss) AS loss,
         sum(cum_loss) AS cum_loss
  FROM band_rows GROUP BY seasoning_month
)
SELECT seasoning_month, CAST(DATE '2025-01-01' + to_months(seasoning_month) AS DATE) AS report_date,
       principal, balance, loss, cum_loss,
       CASE WHEN balance > 0 THEN loss / balance END AS rate,
       CASE WHEN principal <> 0 THEN cum_loss / principal END AS cgco
FROM v
