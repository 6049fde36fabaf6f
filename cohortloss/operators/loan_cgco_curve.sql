WITH
{{_resolved_book}},
grp AS (SELECT product, min(vintage_date) AS anchor, sum(loan_amount) AS principal FROM book GROUP BY product),
months AS (SELECT product, anchor, principal, CAST(unnest(generate_series(1, 60)) AS INTEGER) AS month FROM grp)
SELECT m.product, m.month, m.principal,
       coalesce((SELECT sum(coalesce(b.charge_off_amount, 0.0)) FROM book b
                 WHERE b.product = m.product AND b.charge_off_date IS NOT NULL
                   AND b.charge_off_date <= CAST(m.anchor + to_months(m.month) AS DATE)), 0.0) AS cum_charge_off,
       CASE WHEN m.principal > 0 THEN
         coalesce((SELECT sum(coalesce(b.charge_off_amount, 0.0)) FROM book b
                   WHERE b.product = m.product AND b.charge_off_date IS NOT NULL
                     AND b.charge_off_date <= CAST(m.anchor + to_months(m.month) AS DATE)), 0.0) / m.principal END AS cgco
FROM months m
