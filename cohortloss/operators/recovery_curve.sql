WITH
{{_clean_panel}},
lost AS (SELECT loan_id, sum(charge_off_amount) AS l FROM clean_panel GROUP BY loan_id HAVING sum(charge_off_amount) > 0),
firsts AS (SELECT loan_id, fico_band, report_date FROM clean_panel WHERE charge_off_flag = 1 QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY seasoning_month) = 1),
loans AS (SELECT *, (2024 - year(report_date)) * 12 + 12 - month(report_date) AS reached FROM firsts JOIN lost USING (loan_id)),
ages AS (SELECT fico_band, k, count(*) AS loans, sum(l) AS charge_off FROM loans JOIN range(0, 400) r(k) ON k <= reached GROUP BY fico_band, k),
paid AS (
  SELECT fico_band, greatest(0, 12 * (year(posted_date) - year(report_date)) + month(posted_date) - month(report_date)) AS k, sum(amount) AS recovered
  FROM recoveries JOIN loans USING (loan_id) WHERE posted_date <= DATE '2024-12-31' AND amount IS NOT NULL AND NOT isnan(amount) GROUP BY ALL
),
rates AS (SELECT fico_band, k, loans, charge_off, coalesce(recovered, 0) AS recovered, coalesce(recovered, 0) / charge_off AS rate FROM ages LEFT JOIN paid USING (fico_band, k))
SELECT fico_band, CAST(k AS INTEGER) AS months_since, loans, round(charge_off, 2) AS charge_off, round(recovered, 2) AS recovered, rate AS recovery_rate,
       sum(rate) OVER w AS cumulative_rate, 1 - sum(rate) OVER w AS loss_share
FROM rates WINDOW w AS (PARTITION BY fico_band ORDER BY k)
