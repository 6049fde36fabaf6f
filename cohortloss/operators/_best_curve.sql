best_seg AS (
  SELECT segment, model, alpha, beta, gamma, r_squared FROM (
    SELECT *, row_number() OVER (PARTITION BY segment ORDER BY r_squared DESC,
              CASE model WHEN 'weibull' THEN 0 WHEN 'lognormal' THEN 1 ELSE 2 END) AS rn
    FROM curve_library
    WHERE status = 'ok' AND target = 'monthly_rate' AND r_squared IS NOT NULL AND r_squared > -1
      AND model IN ('weibull', 'lognormal', 'gompertz')
  ) WHERE rn = 1
),
bands AS (SELECT * FROM (VALUES ('<600'), ('600-649'), ('650-699'), ('700-749'), ('750-799'), ('800+')) b(fico_band)),
best_curve AS (
  SELECT b.fico_band,
         CASE WHEN o.model IS NOT NULL THEN b.fico_band WHEN f.model IS NOT NULL THEN 'aggregate' END AS source_segment,
         coalesce(o.model, f.model) AS model,
         CASE WHEN o.model IS NOT NULL THEN o.alpha ELSE f.alpha END AS alpha,
         CASE WHEN o.model IS NOT NULL THEN o.beta ELSE f.beta END AS beta,
         CASE WHEN o.model IS NOT NULL THEN o.gamma ELSE f.gamma END AS gamma,
         CASE WHEN o.model IS NOT NULL THEN o.r_squared ELSE f.r_squared END AS r_squared
  FROM bands b LEFT JOIN best_seg o ON o.segment = b.fico_band
               LEFT JOIN best_seg f ON f.segment = 'aggregate'
  WHERE o.model IS NOT NULL OR f.model IS NOT NULL
)
