WITH base AS (
  SELECT *, CAST(datediff('day', fy_start, fy_end) AS INTEGER) AS days FROM harmonized_reports WHERE fyear IS NOT NULL
), grp AS (
  SELECT provider_number, fyear, count(*) AS n_reports, COALESCE(sum(days), 0) AS total,
         max(days) AS max_days, max(fy_end) AS max_end
  FROM base GROUP BY provider_number, fyear
), labelled AS (
  SELECT b.*, g.n_reports, g.total,
         CASE WHEN g.n_reports = 1 THEN 'unique reports'
              WHEN g.total < 370 THEN 'total for year'
              WHEN COALESCE(b.days = g.max_days AND b.days > 360 AND b.fy_end = g.max_end, FALSE) THEN 'primary report'
              ELSE 'weighted_average' END AS tier
  FROM base b JOIN grp g ON b.provider_number = g.provider_number AND b.fyear = g.fyear
), rolled_rows AS (
  SELECT *, CASE WHEN tier = 'weighted_average' THEN CAST(days AS DOUBLE) / total ELSE 1.0 END AS w
  FROM labelled WHERE tier IN ('total for year', 'weighted_average')
)
SELECT provider_number, fyear AS year, fy_start, fy_end, date_processed, date_created, beds,
       tot_charges, tot_discounts, tot_operating_exp, ip_charges, icu_charges, ancillary_charges, tot_discharges,
       mcare_discharges, mcaid_discharges, tot_mcare_payment, secondary_mcare_payment, hvbp_payment, hrrp_payment,
       street, city, state, zip, county, tier AS source
FROM labelled WHERE tier IN ('unique reports', 'primary report')
UNION ALL
SELECT provider_number, fyear AS year, min(fy_start), max(fy_end), max(date_processed), min(date_created), max(beds),
       COALESCE(sum(tot_charges * w), 0), COALESCE(sum(tot_discounts * w), 0), COALESCE(sum(tot_operating_exp * w), 0),
       COALESCE(sum(ip_charges * w), 0), COALESCE(sum(icu_charges * w), 0), COALESCE(sum(ancillary_charges * w), 0),
       COALESCE(sum(tot_discharges * w), 0), COALESCE(sum(mcare_discharges * w), 0), COALESCE(sum(mcaid_discharges * w), 0),
       COALESCE(sum(tot_mcare_payment * w), 0), COALESCE(sum(secondary_mcare_payment * w), 0),
       COALESCE(sum(COALESCE(hvbp_payment, 0) * w), 0), COALESCE(sum(COALESCE(hrrp_payment, 0) * w), 0),
       first(street ORDER BY form_version, file_year, report, street NULLS LAST, city NULLS LAST) FILTER (WHERE street IS NOT NULL),
       first(city ORDER BY form_version, file_year, report, street NULLS LAST, city NULLS LAST) FILTER (WHERE city IS NOT NULL),
       first(state ORDER BY form_version, file_year, report, street NULLS LAST, city NULLS LAST) FILTER (WHERE state IS NOT NULL),
       first(zip ORDER BY form_version, file_year, report, street NULLS LAST, city NULLS LAST) FILTER (WHERE zip IS NOT NULL),
       first(county ORDER BY form_version, file_year, report, street NULLS LAST, city NULLS LAST) FILTER (WHERE county IS NOT NULL),
       tier
FROM rolled_rows GROUP BY provider_number, fyear, tier
