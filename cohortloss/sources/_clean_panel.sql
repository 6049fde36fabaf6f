-- Common-table expressions building the clean panel from loan_months.
clean_src AS (
  SELECT loan_id, vintage_date, report_date, seasoning_month, fico_score,
         CASE WHEN isnan(loan_amount) THEN NULL ELSE loan_amount END AS loan_amount,
         charge_off_flag,
         CASE WHEN isnan(charge_off_amount) THEN NULL ELSE charge_off_amount END AS charge_off_amount,
         CASE WHEN isnan(outstanding_balance) THEN NULL ELSE outstanding_balance END AS outstanding_balance,
         CASE WHEN isnan(interest_rate) THEN NULL ELSE interest_rate END AS interest_rate,
         term, fico_band, risk_grade, product, received_at
  FROM loan_months
  WHERE loan_id IS NOT NULL AND trim(loan_id) NOT IN ('', 'nan', 'None')
),
clean_valid AS (
  SELECT * FROM clean_src
  WHERE vintage_date IS NOT NULL AND fico_score IS NOT NULL AND loan_amount IS NOT NULL
    AND NOT coalesce(fico_score < 300 OR fico_score > 850, false)
    AND NOT coalesce(charge_off_flag NOT IN (0, 1), false)
    AND NOT coalesce(seasoning_month < 0, false)
    AND NOT coalesce(loan_amount <= 0, false)
    AND NOT coalesce(charge_off_amount < 0, false)
),
clean_ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY loan_id, seasoning_month
           ORDER BY received_at DESC NULLS LAST, report_date DESC NULLS LAST,
                    charge_off_flag DESC NULLS LAST, charge_off_amount DESC NULLS LAST,
                    outstanding_balance DESC NULLS LAST, loan_amount DESC NULLS LAST,
                    fico_score DESC NULLS LAST, vintage_date DESC NULLS LAST,
                    interest_rate DESC NULLS LAST, term DESC NULLS LAST,
                    fico_band DESC NULLS LAST, risk_grade DESC NULLS LAST,
                    product DESC NULLS LAST) AS rn
  FROM clean_valid
),
clean_banded AS (
  SELECT loan_id, vintage_date, report_date, seasoning_month, fico_score, loan_amount,
         charge_off_flag, charge_off_amount, outstanding_balance, interest_rate, term,
         coalesce(fico_band,
                  CASE WHEN fico_score >= 800 THEN '800+' WHEN fico_score >= 750 THEN '750-799'
                       WHEN fico_score >= 700 THEN '700-749' WHEN fico_score >= 650 THEN '650-699'
                       WHEN fico_score >= 600 THEN '600-649' ELSE '<600' END) AS fico_band,
         risk_grade, product, received_at
  FROM clean_ranked WHERE rn = 1
),
clean_panel AS (
  SELECT loan_id, vintage_date, report_date, seasoning_month, fico_score, loan_amount,
         charge_off_flag, charge_off_amount, outstanding_balance, interest_rate, term, fico_band,
         coalesce(risk_grade, CASE fico_band WHEN '600-649' THEN 5 WHEN '650-699' THEN 4
                                             WHEN '700-749' THEN 3 WHEN '750-799' THEN 2
                                             WHEN '800+' THEN 1 END) AS risk_grade,
         product, received_at
  FROM clean_banded
)
