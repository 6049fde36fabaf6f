SELECT segment, model, target, rmse, r_squared, alpha, beta, gamma,
       CASE WHEN model = 'ensemble' THEN 'Medium' ELSE 'High' END AS explainability,
       CAST(dense_rank() OVER (PARTITION BY segment, target ORDER BY r_squared DESC NULLS LAST) AS INTEGER) AS r2_rank
FROM curve_library WHERE status = 'ok'
