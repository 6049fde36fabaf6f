cohort_last AS (SELECT vintage_date, fico_band, max(seasoning_month) AS cl FROM clean_panel GROUP BY 1, 2),
cl_loans AS (
  SELECT loan_id, min(seasoning_month) AS first_m,
         min(CASE WHEN charge_off_flag = 1 THEN seasoning_month END) AS flagged,
         arg_min_null(vintage_date, seasoning_month) AS vintage_date,
         arg_min_null(fico_band, seasoning_month) AS fico_band,
         arg_min_null(fico_score, seasoning_month) AS fico_score,
         arg_min_null(loan_amount, seasoning_month) AS loan_amount,
         arg_min_null(term, seasoning_month) AS term,
         arg_min_null(risk_grade, seasoning_month) AS risk_grade
  FROM clean_panel GROUP BY loan_id
),
cl_grid AS (
  SELECT l.*, unnest(generate_series(l.first_m, c.cl)) AS m
  FROM cl_loans l JOIN cohort_last c ON l.vintage_date = c.vintage_date AND l.fico_band = c.fico_band
),
completed AS (
  SELECT loan_id, seasoning_month, vintage_date, report_date, fico_score, loan_amount, charge_off_flag,
         charge_off_amount, outstanding_balance, false AS is_filled, fico_band, risk_grade
  FROM clean_panel
  UNION ALL
  SELECT g.loan_id, CAST(g.m AS INTEGER), g.vintage_date, CAST(g.vintage_date + to_months(CAST(g.m AS INTEGER)) AS DATE),
         g.fico_score, g.loan_amount,
         CASE WHEN g.flagged IS NOT NULL AND g.m >= g.flagged THEN 1 ELSE 0 END,
         0.0,
         CASE WHEN g.flagged IS NOT NULL AND g.m >= g.flagged THEN 0.0
              ELSE greatest(0.0, g.loan_amount * (1 - g.m / CAST(coalesce(g.term, 120) AS DOUBLE))) END,
         true, g.fico_band, g.risk_grade
  FROM cl_grid g
  WHERE NOT EXISTS (SELECT 1 FROM clean_panel p WHERE p.loan_id = g.loan_id AND p.seasoning_month = g.m)
)
