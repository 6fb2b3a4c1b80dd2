WITH spelled AS (
  SELECT h.provider_number, h.fy_end, h.form_version, h.report, a.field,
         NULLIF(nfc_normalize(upper(trim(a.value))), '') AS value
  FROM harmonized_reports h
  JOIN (
    SELECT form_version, report, unnest(['street', 'city', 'state', 'zip', 'county']) AS field, unnest([street, city, state, zip, county]) AS value
    FROM harmonized_reports
    UNION ALL
    SELECT form_version, rpt_rec_num, 'ownership', prvdr_ctrl_type_cd FROM report_index
  ) a USING (form_version, report)
  WHERE h.fy_end IS NOT NULL
), tidy AS (
  SELECT * REPLACE (CASE WHEN field = 'zip' AND regexp_full_match(value, '[0-9]{1,5}(-[0-9]{4})?')
                         THEN lpad(split_part(value, '-', 1), 5, '0') ELSE value END AS value)
  FROM spelled
), filed AS (
  SELECT provider_number, fy_end, form_version, report, field, min(value) AS value
  FROM tidy GROUP BY ALL
), counted AS (
  SELECT * FROM filed
  QUALIFY row_number() OVER (PARTITION BY provider_number, fy_end, field ORDER BY form_version DESC, report DESC) = 1
), known AS (
  SELECT c.provider_number, c.fy_end, c.field,
         coalesce(
           (SELECT arg_max(e.value, e.fy_end) FROM counted e WHERE e.provider_number = c.provider_number AND e.field = c.field AND e.fy_end <= c.fy_end AND e.value IS NOT NULL),
           (SELECT arg_min(l.value, l.fy_end) FROM counted l WHERE l.provider_number = c.provider_number AND l.field = c.field AND l.fy_end > c.fy_end AND l.value IS NOT NULL)) AS value
  FROM counted c
), wide AS (
  SELECT provider_number, fy_end,
         max(value) FILTER (WHERE field = 'ownership') AS ownership, max(value) FILTER (WHERE field = 'street') AS street,
         max(value) FILTER (WHERE field = 'city') AS city, max(value) FILTER (WHERE field = 'state') AS state,
         max(value) FILTER (WHERE field = 'zip') AS zip, max(value) FILTER (WHERE field = 'county') AS county
  FROM known GROUP BY provider_number, fy_end
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY provider_number ORDER BY fy_end)
            - row_number() OVER (PARTITION BY provider_number, ownership, street, city, state, zip, county ORDER BY fy_end) AS run
  FROM wide
), runs AS (
  SELECT provider_number, min(fy_end) AS valid_from, ownership, street, city, state, zip, county, count(*) AS reports
  FROM placed GROUP BY provider_number, run, ownership, street, city, state, zip, county
)
SELECT provider_number, valid_from,
       CAST(lead(valid_from) OVER (PARTITION BY provider_number ORDER BY valid_from) - INTERVAL 1 DAY AS DATE) AS valid_to,
       ownership, street, city, state, zip, county, reports
FROM runs
