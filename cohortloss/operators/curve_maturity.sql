WITH
{{_curves}},
{{_maturity}}
SELECT segment, vintage, n_points, mature FROM maturity
