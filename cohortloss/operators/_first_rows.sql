first_rows AS (
  SELECT loan_id,
         arg_min_null(vintage_date, seasoning_month) AS vintage_date,
         arg_min_null(fico_band, seasoning_month) AS fico_band,
         arg_min_null(risk_grade, seasoning_month) AS risk_grade,
         arg_min_null(loan_amount, seasoning_month) AS loan_amount
  FROM clean_panel GROUP BY loan_id
)
