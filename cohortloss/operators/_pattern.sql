mature_v AS (SELECT DISTINCT segment, vintage FROM curves WHERE mob = 60),
typ AS (
  SELECT c.segment, c.mob, count(*) AS vintage_count, avg(c.cum_loss) AS typical_cum_loss
  FROM curves c JOIN mature_v v ON c.segment = v.segment AND c.vintage = v.vintage
  WHERE c.mob <= 60 GROUP BY c.segment, c.mob
),
pattern AS (
  SELECT t.segment, t.mob, t.vintage_count, t.typical_cum_loss,
         t.typical_cum_loss - coalesce(p.typical_cum_loss, 0.0) AS increment,
         CASE WHEN e.typical_cum_loss > 0 THEN t.typical_cum_loss / e.typical_cum_loss END AS share
  FROM typ t
  LEFT JOIN typ p ON p.segment = t.segment AND p.mob = t.mob - 1
  LEFT JOIN typ e ON e.segment = t.segment AND e.mob = 60
),
obs AS (
  SELECT segment, vintage, max(mob) AS observed_mob, arg_max_null(cum_loss, mob) AS observed_cum_loss
  FROM curves GROUP BY segment, vintage
)
