WITH
{{_clean_panel}},
loans AS (
  SELECT loan_id, max(seasoning_month) AS last,
         arg_min_null(vintage_date, seasoning_month) AS vintage_date,
         arg_min_null(fico_score, seasoning_month) AS fico_score,
         arg_min_null(loan_amount, seasoning_month) AS loan_amount
  FROM clean_panel GROUP BY loan_id
),
grid AS (SELECT loan_id, vintage_date, fico_score, loan_amount, unnest(generate_series(0, last)) AS m FROM loans)
SELECT loan_id, seasoning_month, vintage_date, report_date, fico_score, loan_amount, charge_off_flag,
       charge_off_amount, outstanding_balance, false AS is_filled
FROM clean_panel
UNION ALL
SELECT g.loan_id, CAST(g.m AS INTEGER), g.vintage_date, CAST(g.vintage_date + to_months(CAST(g.m AS INTEGER)) AS DATE),
       g.fico_score, g.loan_amount, 0, 0.0, CAST(NULL AS DOUBLE), true
FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM clean_panel p WHERE p.loan_id = g.loan_id AND p.seasoning_month = g.m)
