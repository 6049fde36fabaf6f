scaling AS (
  SELECT o.segment, o.vintage, o.observed_mob, o.observed_cum_loss,
         CASE WHEN o.observed_mob >= 60 THEN 1.0 ELSE p.share END AS share
  FROM obs o LEFT JOIN pattern p ON p.segment = o.segment AND p.mob = o.observed_mob
),
additive AS (
  SELECT o.segment, o.vintage, o.observed_mob, o.observed_cum_loss,
         o.observed_cum_loss + coalesce((SELECT sum(p.increment) FROM pattern p
                                         WHERE p.segment = o.segment AND p.mob > o.observed_mob AND p.mob <= 60), 0.0) AS ultimate
  FROM obs o
)
