SELECT r.rpt_rec_num AS report, r.prvdr_num AS provider_number, r.npi, r.rpt_stus_cd AS status,
       r.fy_bgn_dt AS fy_start, r.fy_end_dt AS fy_end, r.proc_dt AS date_processed, r.fi_creat_dt AS date_created,
       r.file_year, r.form_version,
       v_beds.val AS beds,
       v_tot_charges.val AS tot_charges,
       v_tot_discounts.val AS tot_discounts,
       v_tot_operating_exp.val AS tot_operating_exp,
       v_ip_charges.val AS ip_charges,
       v_icu_charges.val AS icu_charges,
       v_ancillary_charges.val AS ancillary_charges,
       v_tot_discharges.val AS tot_discharges,
       v_mcare_discharges.val AS mcare_discharges,
       v_mcaid_discharges.val AS mcaid_discharges,
       v_tot_mcare_payment.val AS tot_mcare_payment,
       v_secondary_mcare_payment.val AS secondary_mcare_payment,
       v_street.val AS street,
       v_city.val AS city,
       v_state.val AS state,
       v_zip.val AS zip,
       v_county.val AS county
FROM (SELECT DISTINCT * FROM report_index WHERE form_version = 1996 AND file_year BETWEEN 1998 AND 2011) r
LEFT JOIN (SELECT rpt_rec_num, num_value AS val FROM mapped_cells WHERE form_version = 1996 AND variable = 'beds') v_beds USING (rpt_rec_num)
LEFT JOIN (SELECT rpt_rec_num, num_value AS val FROM mapped_cells WHERE form_version = 1996 AND variable = 'tot_charges') v_tot_charges USING (rpt_rec_num)
LEFT JOIN (SELECT rpt_rec_num, num_value AS val FROM mapped_cells WHERE form_version = 1996 AND variable = 'tot_discounts') v_tot_discounts USING (rpt_rec_num)
LEFT JOIN (SELECT rpt_rec_num, num_value AS val FROM mapped_cells WHERE form_version = 1996 AND variable = 'tot_operating_exp') v_tot_operating_exp USING (rpt_rec_num)
LEFT JOIN (SELECT rpt_rec_num, num_value AS val FROM mapped_cells WHERE form_version = 1996 AND variable = 'ip_charges') v_ip_charges USING (rpt_rec_num)
LEFT JOIN (SELECT rpt_rec_num, num_value AS val FROM mapped_cells WHERE form_version = 1996 AND variable = 'icu_charges') v_icu_charges USING (rpt_rec_num)
LEFT JOIN (SELECT rpt_rec_num, num_value AS val FROM mapped_cells WHERE form_version = 1996 AND variable = 'ancillary_charges') v_ancillary_charges USING (rpt_rec_num)
LEFT JOIN (SELECT rpt_rec_num, num_value AS val FROM mapped_cells WHERE form_version = 1996 AND variable = 'tot_discharges') v_tot_discharges USING (rpt_rec_num)
LEFT JOIN (SELECT rpt_rec_num, num_value AS val FROM mapped_cells WHERE form_version = 1996 AND variable = 'mcare_discharges') v_mcare_discharges USING (rpt_rec_num)
LEFT JOIN (SELECT rpt_rec_num, num_value AS val FROM mapped_cells WHERE form_version = 1996 AND variable = 'mcaid_discharges') v_mcaid_discharges USING (rpt_rec_num)
LEFT JOIN (SELECT rpt_rec_num, num_value AS val FROM mapped_cells WHERE form_version = 1996 AND variable = 'tot_mcare_payment') v_tot_mcare_payment USING (rpt_rec_num)
LEFT JOIN (SELECT rpt_rec_num, num_value AS val FROM mapped_cells WHERE form_version = 1996 AND variable = 'secondary_mcare_payment') v_secondary_mcare_payment USING (rpt_rec_num)
LEFT JOIN (SELECT rpt_rec_num, text_value AS val FROM mapped_cells WHERE form_version = 1996 AND variable = 'street') v_street USING (rpt_rec_num)
LEFT JOIN (SELECT rpt_rec_num, text_value AS val FROM mapped_cells WHERE form_version = 1996 AND variable = 'city') v_city USING (rpt_rec_num)
LEFT JOIN (SELECT rpt_rec_num, text_value AS val FROM mapped_cells WHERE form_version = 1996 AND variable = 'state') v_state USING (rpt_rec_num)
LEFT JOIN (SELECT rpt_rec_num, text_value AS val FROM mapped_cells WHERE form_version = 1996 AND variable = 'zip') v_zip USING (rpt_rec_num)
LEFT JOIN (SELECT rpt_rec_num, text_value AS val FROM mapped_cells WHERE form_version = 1996 AND variable = 'county') v_county USING (rpt_rec_num)