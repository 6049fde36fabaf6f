WITH
{{_clean_panel}},
win AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_id, seasoning_month
                                 ORDER BY received_at DESC NULLS LAST, update_id DESC NULLS LAST) AS rn
    FROM panel_updates
  ) WHERE rn = 1 AND op IN ('upsert', 'delete') AND loan_id IN (SELECT loan_id FROM clean_panel)
),
kept AS (
  SELECT p.loan_id, p.vintage_date,
         CASE WHEN w.op = 'upsert' THEN w.report_date ELSE p.report_date END AS report_date,
         p.seasoning_month, p.fico_score, p.loan_amount,
         CASE WHEN w.op = 'upsert' THEN w.charge_off_flag ELSE p.charge_off_flag END AS charge_off_flag,
         CASE WHEN w.op = 'upsert' THEN w.charge_off_amount ELSE p.charge_off_amount END AS charge_off_amount,
         CASE WHEN w.op = 'upsert' THEN w.outstanding_balance ELSE p.outstanding_balance END AS outstanding_balance,
         p.interest_rate, p.term, p.fico_band, p.risk_grade, p.product,
         CASE WHEN w.op = 'upsert' THEN w.received_at ELSE p.received_at END AS received_at
  FROM clean_panel p LEFT JOIN win w ON p.loan_id = w.loan_id AND p.seasoning_month = w.seasoning_month
  WHERE w.op IS NULL OR w.op <> 'delete'
),
top AS (
  SELECT loan_id, arg_max_null(vintage_date, seasoning_month) AS vintage_date,
         arg_max_null(fico_score, seasoning_month) AS fico_score,
         arg_max_null(loan_amount, seasoning_month) AS loan_amount,
         arg_max_null(interest_rate, seasoning_month) AS interest_rate,
         arg_max_null(term, seasoning_month) AS term, arg_max_null(fico_band, seasoning_month) AS fico_band,
         arg_max_null(risk_grade, seasoning_month) AS risk_grade, arg_max_null(product, seasoning_month) AS product
  FROM clean_panel GROUP BY loan_id
),
added AS (
  SELECT w.loan_id, t.vintage_date, w.report_date, w.seasoning_month, t.fico_score, t.loan_amount,
         w.charge_off_flag, w.charge_off_amount, w.outstanding_balance, t.interest_rate, t.term,
         t.fico_band, t.risk_grade, t.product, w.received_at
  FROM win w JOIN top t ON w.loan_id = t.loan_id
  WHERE w.op = 'upsert'
    AND NOT EXISTS (SELECT 1 FROM clean_panel p WHERE p.loan_id = w.loan_id AND p.seasoning_month = w.seasoning_month)
)
SELECT * FROM kept UNION ALL SELECT * FROM added
