WITH
{{_clean_panel}},
{{_triangle}},
{{_early_rates}},
{{_quality}},
ranked AS (
  SELECT fico_band, vintage_date, quality_score,
         row_number() OVER (PARTITION BY fico_band ORDER BY quality_score ASC, vintage_date ASC) AS best_pos,
         row_number() OVER (PARTITION BY fico_band ORDER BY quality_score DESC, vintage_date ASC) AS worst_pos
  FROM scored WHERE quality_score IS NOT NULL
)
SELECT fico_band, 'best' AS kind, CAST(best_pos AS INTEGER) AS position, vintage_date, quality_score FROM ranked WHERE best_pos <= 3
UNION ALL
SELECT fico_band, 'worst', CAST(worst_pos AS INTEGER), vintage_date, quality_score FROM ranked WHERE worst_pos <= 3
