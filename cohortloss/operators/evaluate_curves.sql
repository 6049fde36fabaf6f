WITH pts AS (
  SELECT segment, model, target, alpha, beta, gamma, CAST(m AS INTEGER) AS month, CAST(m AS DOUBLE) AS x
  FROM curve_library, range(1, 61) r(m) WHERE status = 'ok'
)
SELECT segment, model, target, month, {{_curve_value}} AS value FROM pts
