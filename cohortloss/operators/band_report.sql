WITH
{{_clean_panel}},
{{_triangle}},
{{_first_defaults}},
per_loan AS (
  SELECT fico_band, loan_id, arg_min_null(loan_amount, seasoning_month) AS principal,
         max(CASE WHEN charge_off_flag = 1 THEN 1 ELSE 0 END) AS defaulted, sum(charge_off_amount) AS co
  FROM clean_panel GROUP BY fico_band, loan_id
),
bands AS (
  SELECT fico_band, count(*) AS loan_count, CAST(sum(defaulted) AS BIGINT) AS charged_off_loans,
         sum(principal) AS total_principal, sum(co) AS total_charge_off
  FROM per_loan GROUP BY fico_band
),
peak AS (SELECT fico_band, max(charge_off_rate) AS peak_rate FROM triangle GROUP BY fico_band),
timing AS (SELECT fico_band, avg(seasoning_month) AS mean_charge_off_month FROM first_defaults GROUP BY fico_band)
SELECT b.fico_band,
       CASE b.fico_band WHEN '600-649' THEN 5 WHEN '650-699' THEN 4 WHEN '700-749' THEN 3
                        WHEN '750-799' THEN 2 WHEN '800+' THEN 1 END AS risk_grade,
       loan_count, charged_off_loans, total_principal, total_charge_off,
       CASE WHEN total_principal > 0 THEN total_charge_off / total_principal END AS lifetime_loss_rate,
       p.peak_rate, t.mean_charge_off_month
FROM bands b LEFT JOIN peak p ON b.fico_band = p.fico_band LEFT JOIN timing t ON b.fico_band = t.fico_band
