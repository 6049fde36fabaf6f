dsrc AS (
  SELECT *,
         min(CASE WHEN charge_off_flag = 1 THEN seasoning_month END) OVER (PARTITION BY loan_id) AS flagged,
         coalesce(sum(CASE WHEN seasoning_month < 6 THEN charge_off_amount END) OVER (PARTITION BY loan_id), 0.0) AS early
  FROM defer_in
),
deferred AS (
  SELECT loan_id, seasoning_month, vintage_date, report_date, fico_score, loan_amount,
         CASE WHEN flagged < 6 AND seasoning_month < 6 THEN 0 WHEN flagged < 6 AND seasoning_month = 6 THEN 1
              ELSE charge_off_flag END AS charge_off_flag,
         CASE WHEN flagged < 6 AND seasoning_month < 6 THEN 0.0
              WHEN flagged < 6 AND seasoning_month = 6 THEN charge_off_amount + early
              ELSE charge_off_amount END AS charge_off_amount,
         outstanding_balance, is_filled, fico_band, risk_grade
  FROM dsrc
  UNION ALL
  SELECT loan_id, 6, arg_min_null(vintage_date, seasoning_month),
         CAST(arg_min_null(vintage_date, seasoning_month) + to_months(6) AS DATE),
         arg_min_null(fico_score, seasoning_month), arg_min_null(loan_amount, seasoning_month),
         1, max(early), 0.0, true, arg_min_null(fico_band, seasoning_month), arg_min_null(risk_grade, seasoning_month)
  FROM dsrc WHERE flagged < 6
  GROUP BY loan_id HAVING max(CASE WHEN seasoning_month = 6 THEN 1 ELSE 0 END) = 0
)
