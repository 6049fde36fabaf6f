WITH
{{_clean_panel}},
{{_triangle}}
SELECT count(*) AS row_count,
       count(*) FILTER (WHERE cgco IS NULL) AS null_cgco,
       count(*) FILTER (WHERE cgco < 0) AS below_zero,
       count(*) FILTER (WHERE cgco > 1) AS above_one
FROM triangle
