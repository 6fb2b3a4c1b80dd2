WITH unioned AS (
  SELECT report, provider_number, npi, status, fy_start, fy_end, date_processed, date_created, file_year, form_version,
         beds, tot_charges, tot_discounts, tot_operating_exp, ip_charges, icu_charges, ancillary_charges, tot_discharges,
         mcare_discharges, mcaid_discharges, tot_mcare_payment, secondary_mcare_payment,
         CAST(NULL AS DOUBLE) AS hvbp_payment, CAST(NULL AS DOUBLE) AS hrrp_payment, street, city, state, zip, county
  FROM wide_reports_1996
  UNION ALL
  SELECT report, provider_number, npi, status, fy_start, fy_end, date_processed, date_created, file_year, form_version,
         beds, tot_charges, tot_discounts, tot_operating_exp, ip_charges, icu_charges, ancillary_charges, tot_discharges,
         mcare_discharges, mcaid_discharges, tot_mcare_payment, secondary_mcare_payment,
         hvbp_payment, hrrp_payment, street, city, state, zip, county
  FROM wide_reports_2010
), parsed AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(fy_start, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(fy_start, '%m/%d/%Y') AS DATE) END AS fy_start,
    CASE WHEN regexp_full_match(fy_end, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(fy_end, '%m/%d/%Y') AS DATE) END AS fy_end,
    CASE WHEN regexp_full_match(date_processed, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(date_processed, '%m/%d/%Y') AS DATE) END AS date_processed,
    CASE WHEN regexp_full_match(date_created, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(date_created, '%m/%d/%Y') AS DATE) END AS date_created,
    abs(tot_discounts) AS tot_discounts,
    abs(hrrp_payment) AS hrrp_payment)
  FROM unioned
)
SELECT *, CAST(year(fy_end) AS INTEGER) AS fyear FROM parsed
