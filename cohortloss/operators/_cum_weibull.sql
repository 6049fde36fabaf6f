cum_weibull AS (
  SELECT segment AS fico_band, alpha, beta, gamma,
         alpha * (1 - exp(-pow(60.0 / beta, gamma))) AS v60
  FROM curve_library WHERE status = 'ok' AND model = 'weibull' AND target = 'cumulative'
)
