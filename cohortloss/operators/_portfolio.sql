plan_h AS (
  SELECT scen, vintage_date, fico_band, p, h FROM (
    SELECT scen, vintage_date, fico_band, loan_amount AS p,
           CAST((year(DATE '2029-12-01') - year(vintage_date)) * 12 + month(DATE '2029-12-01') - month(vintage_date) AS INTEGER) AS h
    FROM plan_src
  ) WHERE h >= 0
),
{{_band_rows}},
port_cells AS (
  SELECT scen, report_date, sum(balance) AS balance, sum(loss) AS loss FROM band_rows GROUP BY scen, report_date
),
portfolio AS (
  SELECT scen, report_date, balance, loss,
         sum(loss) OVER (PARTITION BY scen ORDER BY report_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_loss,
         CASE WHEN balance > 0 THEN loss / balance END AS rate
  FROM port_cells
)
