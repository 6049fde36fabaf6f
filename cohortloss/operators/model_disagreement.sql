WITH pts AS (
  SELECT segment, model, target, alpha, beta, gamma, r_squared, CAST(m AS INTEGER) AS month, CAST(m AS DOUBLE) AS x
  FROM curve_library, range(1, 61) r(m) WHERE status = 'ok' AND target = 'monthly_rate'
),
vals AS (SELECT segment, month, greatest(r_squared, 0.0) AS w, {{_curve_value}} AS value FROM pts)
SELECT segment, month, count(*) AS n_models, max(value) - min(value) AS spread,
       CASE WHEN sum(w) > 0 THEN sum(w * value) / sum(w) ELSE avg(value) END AS weighted_value,
       max(value) - min(value) > 0.0005 AS disagree
FROM vals GROUP BY segment, month
