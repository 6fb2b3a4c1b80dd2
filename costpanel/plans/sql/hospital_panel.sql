WITH rolled_rows AS (
  SELECT *,
         CASE WHEN tier = 'weighted_average' THEN CAST(days AS DOUBLE) / total ELSE 1.0 END AS w,
         row_number() OVER (PARTITION BY provider_number, fyear, tier
                            ORDER BY form_version, file_year, report, street NULLS LAST, city NULLS LAST) AS rn
  FROM report_tiers WHERE tier IN ('total for year', 'weighted_average')
)
SELECT provider_number, fyear AS year, fy_start, fy_end, date_processed, date_created, beds,
       tot_charges, tot_discounts, tot_operating_exp, ip_charges, icu_charges, ancillary_charges, tot_discharges,
       mcare_discharges, mcaid_discharges, tot_mcare_payment, secondary_mcare_payment, hvbp_payment, hrrp_payment,
       street, city, state, zip, county, tier AS source
FROM report_tiers WHERE tier IN ('unique reports', 'primary report')
UNION ALL
SELECT provider_number, fyear AS year,
       CASE WHEN count(fy_start) = count(*) THEN min(fy_start) END,
       CASE WHEN count(fy_end) = count(*) THEN max(fy_end) END,
       CASE WHEN count(date_processed) = count(*) THEN max(date_processed) END,
       CASE WHEN count(date_created) = count(*) THEN min(date_created) END,
       CASE WHEN count(beds) = count(*) THEN max(beds) END,
       CASE WHEN count(tot_charges) = count(*) THEN sum(tot_charges * w) END,
       CASE WHEN count(tot_discounts) = count(*) THEN sum(tot_discounts * w) END,
       CASE WHEN count(tot_operating_exp) = count(*) THEN sum(tot_operating_exp * w) END,
       CASE WHEN count(ip_charges) = count(*) THEN sum(ip_charges * w) END,
       CASE WHEN count(icu_charges) = count(*) THEN sum(icu_charges * w) END,
       CASE WHEN count(ancillary_charges) = count(*) THEN sum(ancillary_charges * w) END,
       CASE WHEN count(tot_discharges) = count(*) THEN sum(tot_discharges * w) END,
       CASE WHEN count(mcare_discharges) = count(*) THEN sum(mcare_discharges * w) END,
       CASE WHEN count(mcaid_discharges) = count(*) THEN sum(mcaid_discharges * w) END,
       CASE WHEN count(tot_mcare_payment) = count(*) THEN sum(tot_mcare_payment * w) END,
       CASE WHEN count(secondary_mcare_payment) = count(*) THEN sum(secondary_mcare_payment * w) END,
       sum(COALESCE(hvbp_payment, 0) * w),
       sum(COALESCE(hrrp_payment, 0) * w),
       max(CASE WHEN rn = 1 THEN street END), max(CASE WHEN rn = 1 THEN city END), max(CASE WHEN rn = 1 THEN state END),
       max(CASE WHEN rn = 1 THEN zip END), max(CASE WHEN rn = 1 THEN county END),
       tier
FROM rolled_rows GROUP BY provider_number, fyear, tier
