WITH
{{_curves}},
{{_pattern}},
{{_scaling}}
SELECT s.segment, s.vintage, s.observed_mob, s.observed_cum_loss,
       CASE WHEN s.share <> 0 THEN s.observed_cum_loss / s.share END AS scaling_ultimate,
       a.ultimate AS additive_ultimate,
       CASE WHEN s.share <> 0 THEN s.observed_cum_loss / s.share END - a.ultimate AS difference
FROM scaling s JOIN additive a ON s.segment = a.segment AND s.vintage = a.vintage
