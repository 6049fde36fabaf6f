WITH
{{_clean_panel}},
{{_triangle}},
{{_early_rates}},
{{_quality}}
SELECT vintage_date, fico_band, rate_12, rate_18, rank_12, rank_18, quality_score FROM scored
