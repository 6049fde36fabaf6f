WITH
{{_clean_panel}},
{{_loan_states}},
moves AS (
  SELECT a.fico_band, a.state AS from_state,
         CASE WHEN b.state IS NOT NULL THEN b.state WHEN a.report_date < DATE '2024-12-01' AND a.seasoning_month = max(a.seasoning_month) OVER (PARTITION BY a.loan_id) THEN 'left' END AS to_state
  FROM states a LEFT JOIN states b ON b.loan_id = a.loan_id AND b.seasoning_month = a.seasoning_month + 1
)
SELECT fico_band, from_state, to_state, count(*) AS loans, count(*) / sum(count(*)) OVER (PARTITION BY fico_band, from_state) AS roll_rate
FROM moves WHERE from_state <> 'charged_off' AND to_state IS NOT NULL GROUP BY fico_band, from_state, to_state
