CASE model
  WHEN 'weibull' THEN alpha * (1 - exp(-pow(x / beta, gamma)))
  WHEN 'lognormal' THEN CASE WHEN x <= 0 THEN 0.0 ELSE alpha * (
      list_transform([(ln(greatest(x, 1e-300)) - beta) / gamma], lambda z: CASE WHEN z > 0 THEN 1 - ({{_lower_tail}}) ELSE {{_lower_tail}} END)[1]) END
  WHEN 'gompertz' THEN alpha * exp(-beta * exp(-gamma * x))
  WHEN 'linear' THEN alpha * x + beta
END
