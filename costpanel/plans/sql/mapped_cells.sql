SELECT DISTINCT c.form_version, c.rpt_rec_num, m.variable, m.kind, c.itm_val_num, c.file_year,
       CASE WHEN m.kind = 'numeric' AND regexp_full_match(trim(c.itm_val_num), '[+-]?[0-9]+(\.[0-9]+)?')
            THEN CAST(trim(c.itm_val_num) AS DOUBLE) END AS num_value,
       CASE WHEN m.kind = 'alpha' THEN c.itm_val_num END AS text_value
FROM (SELECT rpt_rec_num, wksht_cd, line_num, clmn_num, itm_val_num, form_version, file_year, 'numeric' AS kind FROM cell_numbers
      UNION ALL
      SELECT rpt_rec_num, wksht_cd, line_num, clmn_num, itm_val_num, form_version, file_year, 'alpha' AS kind FROM cell_texts) c
JOIN field_map m
  ON c.form_version = m.form_version AND c.wksht_cd = m.wksht_cd AND c.line_num = m.line_num
 AND c.clmn_num = m.clmn_num AND c.kind = m.kind
