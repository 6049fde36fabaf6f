WITH
{{_resolved_book}}
SELECT product, sum(loan_amount) AS principal, sum(coalesce(charge_off_amount, 0.0)) AS charge_off,
       CASE WHEN sum(loan_amount) > 0 THEN sum(coalesce(charge_off_amount, 0.0)) / sum(loan_amount) END AS cgco
FROM book GROUP BY product
UNION ALL
SELECT 'ALL', sum(loan_amount), sum(coalesce(charge_off_amount, 0.0)),
       CASE WHEN sum(loan_amount) > 0 THEN sum(coalesce(charge_off_amount, 0.0)) / sum(loan_amount) END
FROM book
