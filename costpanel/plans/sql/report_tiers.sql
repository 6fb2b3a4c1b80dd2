WITH base AS (
  SELECT *, CAST(datediff('day', fy_start, fy_end) AS INTEGER) AS days FROM harmonized_reports
), grp AS (
  SELECT provider_number, fyear, count(*) AS n_reports,
         CASE WHEN count(days) = count(*) THEN sum(days) END AS total,
         max(days) AS max_days, max(fy_end) AS max_end
  FROM base GROUP BY provider_number, fyear
), flagged AS (
  SELECT b.*, g.n_reports, CAST(g.total AS INTEGER) AS total,
         COALESCE(b.days = g.max_days AND b.days > 360 AND b.fy_end = g.max_end, FALSE) AS is_primary
  FROM base b JOIN grp g ON b.provider_number = g.provider_number AND b.fyear IS NOT DISTINCT FROM g.fyear
), with_group_flag AS (
  SELECT *, bool_or(is_primary) OVER (PARTITION BY provider_number, fyear) AS has_primary FROM flagged
)
SELECT *,
       CASE WHEN n_reports = 1 THEN 'unique reports'
            WHEN total IS NULL THEN 'dropped'
            WHEN total < 370 THEN 'total for year'
            WHEN is_primary THEN 'primary report'
            WHEN has_primary THEN 'discarded'
            ELSE 'weighted_average' END AS tier
FROM with_group_flag
