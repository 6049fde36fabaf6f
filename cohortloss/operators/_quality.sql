quality AS (
  SELECT vintage_date, fico_band, rate_12, rate_18,
         CASE WHEN rate_12 IS NOT NULL THEN
           CAST(rank() OVER (PARTITION BY fico_band ORDER BY rate_12 ASC NULLS LAST) AS DOUBLE)
           + (count(*) OVER (PARTITION BY fico_band, rate_12) - 1) / 2.0 END AS rank_12,
         CASE WHEN rate_18 IS NOT NULL THEN
           CAST(rank() OVER (PARTITION BY fico_band ORDER BY rate_18 ASC NULLS LAST) AS DOUBLE)
           + (count(*) OVER (PARTITION BY fico_band, rate_18) - 1) / 2.0 END AS rank_18
  FROM early
),
scored AS (SELECT *, (rank_12 + rank_18) / 2.0 AS quality_score FROM quality)
