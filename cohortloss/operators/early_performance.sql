WITH
{{_clean_panel}},
{{_triangle}},
{{_early_rates}},
attrs AS (
  SELECT vintage_date, fico_band, count(DISTINCT loan_id) AS loan_count, avg(loan_amount) AS mean_loan_amount,
         avg(interest_rate) AS mean_interest_rate, avg(term) AS mean_term, avg(fico_score) AS mean_fico_score
  FROM clean_panel GROUP BY vintage_date, fico_band
)
SELECT e.vintage_date, e.fico_band, rate_6, rate_12, rate_18, cgco_6, cgco_12, cgco_18, loan_count,
       mean_loan_amount, mean_interest_rate, mean_term, mean_fico_score
FROM early e JOIN attrs a ON e.vintage_date = a.vintage_date AND e.fico_band = a.fico_band
