WITH
{{_curves}},
{{_pattern}},
{{_scaling}}
SELECT segment, vintage, observed_mob, observed_cum_loss, ultimate FROM additive
