WITH
{{_curves}},
{{_pattern}},
{{_scaling}}
SELECT segment, vintage, observed_mob, observed_cum_loss, share,
       CASE WHEN share <> 0 THEN observed_cum_loss / share END AS ultimate
FROM scaling
