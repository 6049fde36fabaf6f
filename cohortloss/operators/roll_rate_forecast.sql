WITH RECURSIVE
{{_clean_panel}},
{{_loan_states}},
moves AS (
  SELECT a.fico_band, a.state AS from_state,
         CASE WHEN b.state IS NOT NULL THEN b.state WHEN a.report_date < DATE '2023-12-01' AND a.seasoning_month = a.last_month THEN 'left' END AS to_state
  FROM (SELECT *, max(seasoning_month) OVER (PARTITION BY loan_id) AS last_month FROM states WHERE report_date <= DATE '2023-12-01') a
  LEFT JOIN (FROM states WHERE report_date <= DATE '2023-12-01') b ON b.loan_id = a.loan_id AND b.seasoning_month = a.seasoning_month + 1
),
rates AS (
  SELECT fico_band, from_state, to_state, count(*) / sum(count(*)) OVER (PARTITION BY fico_band, from_state) AS rate
  FROM moves WHERE from_state <> 'charged_off' AND to_state IS NOT NULL GROUP BY fico_band, from_state, to_state
),
all_states AS (SELECT unnest(['current', '30-59', '60-89', '90+', 'charged_off', 'left']) AS state),
starts AS (FROM states WHERE report_date = DATE '2023-12-01' QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY seasoning_month DESC) = 1),
begins AS (SELECT loan_id, fico_band, state FROM starts WHERE state <> 'charged_off'),
full_rates AS (
  SELECT fico_band, from_state, to_state, rate FROM rates
  UNION ALL
  SELECT b.fico_band, s.state, s.state, 1.0 FROM (SELECT DISTINCT fico_band FROM begins) b, all_states s
  WHERE NOT EXISTS (SELECT 1 FROM rates r WHERE r.fico_band = b.fico_band AND r.from_state = s.state)
),
projected AS (
  SELECT fico_band, state, 0 AS k, CAST(count(*) AS DOUBLE) AS loans FROM begins GROUP BY ALL
  UNION ALL
  SELECT p.fico_band, r.to_state, p.k + 1, sum(p.loans * r.rate) FROM projected p JOIN full_rates r ON r.fico_band = p.fico_band AND r.from_state = p.state
  WHERE p.k < 12 GROUP BY p.fico_band, r.to_state, p.k
),
months AS (SELECT k, CAST(DATE '2023-12-01' + to_months(CAST(k AS INTEGER)) AS DATE) AS d FROM range(1, 13) r(k)),
truth AS (
  SELECT b.fico_band, m.k,
         CASE WHEN EXISTS (SELECT 1 FROM states s WHERE s.loan_id = b.loan_id AND s.state = 'charged_off' AND s.report_date > DATE '2023-12-01' AND s.report_date <= m.d) THEN 'charged_off'
              WHEN EXISTS (SELECT 1 FROM states s WHERE s.loan_id = b.loan_id AND s.report_date >= m.d)
              THEN (SELECT max_by(s.state, {'d': s.report_date, 'm': s.seasoning_month}) FROM states s WHERE s.loan_id = b.loan_id AND s.report_date <= m.d) ELSE 'left' END AS state
  FROM begins b, months m
)
SELECT x.fico_band, m.d AS report_date, s.state, coalesce(p.loans, 0) AS projected_loans, coalesce(t.n, 0) AS actual_loans
FROM (SELECT DISTINCT fico_band FROM begins) x CROSS JOIN months m CROSS JOIN all_states s
LEFT JOIN projected p ON p.fico_band = x.fico_band AND p.k = m.k AND p.state = s.state
LEFT JOIN (SELECT fico_band, k, state, count(*) AS n FROM truth GROUP BY ALL) t ON t.fico_band = x.fico_band AND t.k = m.k AND t.state = s.state
