WITH
{{_cum_weibull}}
SELECT m.scenario, coalesce(sum(CASE WHEN c.v60 IS NOT NULL THEN m.weight END), 0.0) AS covered_weight,
       coalesce(sum(m.weight * c.v60), 0.0) AS cgco_60
FROM band_mixes m LEFT JOIN cum_weibull c ON m.fico_band = c.fico_band
GROUP BY m.scenario
