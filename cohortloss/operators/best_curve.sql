WITH
{{_best_curve}}
SELECT fico_band, source_segment, model, alpha, beta, gamma, r_squared FROM best_curve
