WITH
{{_curves}},
{{_maturity}},
vol AS (SELECT segment, vintage, arg_min_null(loan_volume, mob) AS first_volume FROM curves GROUP BY 1, 2)
SELECT m.segment, m.vintage, n_points, mature, n_points >= 6 AS enough_data, first_volume,
       mature OR n_points >= 6 AS selected
FROM maturity m LEFT JOIN vol v ON m.segment = v.segment AND m.vintage = v.vintage
