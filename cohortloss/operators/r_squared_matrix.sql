SELECT segment, target,
       max(r_squared) FILTER (WHERE model = 'weibull' AND status = 'ok') AS weibull,
       max(r_squared) FILTER (WHERE model = 'lognormal' AND status = 'ok') AS lognormal,
       max(r_squared) FILTER (WHERE model = 'gompertz' AND status = 'ok') AS gompertz,
       max(r_squared) FILTER (WHERE model = 'linear' AND status = 'ok') AS linear
FROM curve_library GROUP BY ALL
