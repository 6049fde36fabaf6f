WITH checks AS (
  SELECT unnest(['score_range', 'flag_value', 'negative_month', 'principal_not_positive', 'negative_charge_off']) AS rule,
         unnest([CASE WHEN fico_score NOT BETWEEN 300 AND 850 THEN fico_score END, CASE WHEN charge_off_flag NOT IN (0, 1) THEN charge_off_flag END,
                 CASE WHEN seasoning_month < 0 THEN seasoning_month END, CASE WHEN loan_amount <= 0 THEN loan_amount END,
                 CASE WHEN charge_off_amount < 0 THEN charge_off_amount END]::DOUBLE[]) AS value
  FROM loan_months
)
SELECT rule, value, count(*) AS row_count FROM checks WHERE value IS NOT NULL GROUP BY ALL
