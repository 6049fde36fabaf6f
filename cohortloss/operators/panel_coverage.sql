WITH
{{_clean_panel}},
per_loan AS (
  SELECT vintage_date, loan_id, count(*) AS n, max(seasoning_month) AS last
  FROM clean_panel GROUP BY vintage_date, loan_id
),
cohort AS (SELECT vintage_date, max(seasoning_month) AS cohort_last_month FROM clean_panel GROUP BY vintage_date)
SELECT p.vintage_date, count(*) AS loan_count, CAST(sum(n) AS BIGINT) AS row_count,
       sum(n) / count(*) AS mean_rows_per_loan, max(c.cohort_last_month) AS cohort_last_month,
       count(*) FILTER (WHERE last < c.cohort_last_month) AS loans_short
FROM per_loan p JOIN cohort c ON p.vintage_date = c.vintage_date
GROUP BY p.vintage_date
