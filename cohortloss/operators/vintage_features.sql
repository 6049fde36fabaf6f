WITH
{{_curves}},
f AS (
  SELECT segment, vintage, max(CASE WHEN mob <= 3 THEN cum_loss END) AS mob_3_loss,
         min(mob) AS first_mob, arg_min_null(loan_volume, mob) AS first_volume
  FROM curves GROUP BY segment, vintage
),
p AS (SELECT DISTINCT segment, vintage, fico_avg, dti_avg FROM vintage_profiles)
SELECT f.segment, f.vintage, mob_3_loss, first_volume, p.fico_avg, p.dti_avg
FROM f LEFT JOIN p ON f.segment = p.segment AND f.vintage = p.vintage
WHERE first_mob <= 3
