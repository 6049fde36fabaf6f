wrows AS (
  SELECT loan_id, vintage_date, seasoning_month,
         CASE WHEN isnan(loan_amount) THEN NULL ELSE loan_amount END AS loan_amount,
         CASE WHEN isnan(charge_off_amount) THEN NULL ELSE charge_off_amount END AS charge_off_amount,
         CASE WHEN isnan(outstanding_balance) THEN NULL ELSE outstanding_balance END AS outstanding_balance,
         CASE WHEN fico_score IS NULL THEN '<600' WHEN fico_score >= 800 THEN '800+'
              WHEN fico_score >= 750 THEN '750-799' WHEN fico_score >= 700 THEN '700-749'
              WHEN fico_score >= 650 THEN '650-699' WHEN fico_score >= 600 THEN '600-649' ELSE '<600' END AS fico_band
  FROM loan_months
  WHERE loan_id IS NOT NULL AND trim(loan_id) NOT IN ('', 'nan', 'None')
)
