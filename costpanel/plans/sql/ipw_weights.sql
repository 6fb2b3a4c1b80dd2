WITH scored AS (
  SELECT provider_number, bed_quart, penalty, price, avg(penalty) OVER (PARTITION BY bed_quart) AS ps
  FROM bed_quartile_sample
)
SELECT *, CASE WHEN penalty = 1 THEN CASE WHEN ps <> 0 THEN 1 / ps END
               WHEN penalty = 0 THEN CASE WHEN ps <> 1 THEN 1 / (1 - ps) END END AS ipw
FROM scored
