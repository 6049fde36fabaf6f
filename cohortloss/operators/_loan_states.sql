-- Common-table expression: every clean panel row with its state of arrears.
states AS (
  SELECT p.loan_id, p.fico_band, p.seasoning_month, p.report_date,
         CASE WHEN p.charge_off_flag = 1 THEN 'charged_off' WHEN coalesce(d.days, 0) < 30 THEN 'current' WHEN d.days < 60 THEN '30-59' WHEN d.days < 90 THEN '60-89' ELSE '90+' END AS state
  FROM clean_panel p LEFT JOIN (SELECT loan_id, report_date, max(days_past_due) AS days FROM delinquencies GROUP BY ALL) d USING (loan_id, report_date)
)
