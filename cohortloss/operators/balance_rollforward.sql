WITH
{{_clean_panel}},
carried AS (
  SELECT loan_id, report_date, charge_off_amount, first_value(fico_band) OVER w AS band,
         CASE WHEN charge_off_flag = 1 THEN 0.0 ELSE coalesce(last_value(outstanding_balance IGNORE NULLS) OVER w, loan_amount) END AS balance,
         lead(report_date) OVER (PARTITION BY loan_id ORDER BY report_date, seasoning_month) AS next_date,
         row_number() OVER (PARTITION BY loan_id ORDER BY report_date, seasoning_month) AS k
  FROM clean_panel WINDOW w AS (PARTITION BY loan_id ORDER BY report_date, seasoning_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
months AS (
  SELECT band, CAST(unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 MONTH)) AS DATE) AS d FROM carried GROUP BY band
),
closing AS (
  SELECT m.band, m.d, coalesce(sum(c.balance), 0) AS closing
  FROM months m LEFT JOIN carried c ON c.band = m.band AND c.report_date <= m.d AND m.d < coalesce(c.next_date, c.report_date + INTERVAL 1 MONTH)
  GROUP BY m.band, m.d
),
flows AS (
  SELECT m.band, m.d, coalesce(sum(c.balance + c.charge_off_amount) FILTER (c.k = 1 AND c.report_date = m.d), 0) AS boarded,
         coalesce(sum(c.charge_off_amount) FILTER (c.report_date = m.d), 0) AS charge_off,
         coalesce(sum(c.balance) FILTER (c.next_date IS NULL AND c.report_date + INTERVAL 1 MONTH = m.d), 0) AS departed
  FROM months m LEFT JOIN carried c ON c.band = m.band AND (c.report_date = m.d OR c.report_date + INTERVAL 1 MONTH = m.d) GROUP BY m.band, m.d
),
chain AS (SELECT *, coalesce(lag(closing) OVER (PARTITION BY band ORDER BY d), 0) AS opening FROM closing JOIN flows USING (band, d))
SELECT band AS fico_band, d AS report_date, round(opening, 2) AS opening_balance, round(boarded, 2) AS boarded, round(charge_off, 2) AS charge_off,
       round(departed, 2) AS departed, round(opening + boarded - charge_off - departed - closing, 2) AS repaid, round(closing, 2) AS closing_balance
FROM chain
