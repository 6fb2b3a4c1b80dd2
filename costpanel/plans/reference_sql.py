"""Reference SQL (DuckDB dialect) stating what each job returns, used to test the Spark jobs.

The raw tables are views named ``report_index``, ``cell_numbers``,
``cell_texts`` and ``field_map``. Stage statements live in ``sql/*.sql`` beside
this module, one file per stage, named for what it computes. Each job's final
statement below reads stage names as if they were tables; :func:`statement`
prefixes the stages it uses (and theirs) as a ``WITH`` chain.

The SQL is deliberately written differently from the Spark plan (per-variable
left joins for extraction, window functions for tiers) so that agreement is
evidence of correctness. Jobs whose result is not exactly determined
(approximate sketches) or needs matrix algebra (matching, robust regressions)
have no statement here; they are tested against NumPy in ``tests/``.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Stage statements in dependency order.
STAGES = [
    "mapped_cells",
    "wide_reports_1996",
    "wide_reports_2010",
    "harmonized_reports",
    "report_tiers",
    "hospital_panel",
    "hospital_panel_skipping_nulls",
    "price_screen_panel",
    "trimmed_log_charges",
    "bed_quartile_sample",
    "ipw_weights",
    "hospital_directory",
]

_PANEL_WINDOW = "year BETWEEN 2008 AND 2015"

EXTRACT_REPORTS_1996 = "SELECT * FROM wide_reports_1996"
EXTRACT_REPORTS_2010 = "SELECT * FROM wide_reports_2010"
HARMONIZE_REPORTS = "SELECT * FROM harmonized_reports"
BUILD_HOSPITAL_PANEL = "SELECT * FROM hospital_panel"
BUILD_HOSPITAL_PANEL_SKIPPING_NULLS = "SELECT * FROM hospital_panel_skipping_nulls"

REPORT_TIER_ASSIGNMENT = """
SELECT form_version, report, provider_number, fyear, days,
       CASE WHEN n_reports > 1 THEN total END AS total, tier,
       CASE WHEN tier = 'weighted_average' THEN CAST(days AS DOUBLE) / total
            WHEN tier IN ('unique reports', 'total for year', 'primary report') THEN 1.0 END AS weight
FROM report_tiers
"""

MAPPED_CELLS_LONG = """
SELECT form_version, rpt_rec_num AS report, min(file_year) AS file_year, variable,
       max(num_value) AS num_value, max(text_value) AS text_value
FROM mapped_cells m
WHERE EXISTS (SELECT 1 FROM report_index r WHERE r.form_version = m.form_version AND r.rpt_rec_num = m.rpt_rec_num)
GROUP BY form_version, rpt_rec_num, variable, itm_val_num
"""

QUARANTINE_BAD_REPORT_DATES = """
WITH r AS (
  SELECT DISTINCT form_version, rpt_rec_num, prvdr_num, file_year, fy_bgn_dt, fy_end_dt,
         NOT COALESCE(regexp_full_match(fy_bgn_dt, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                      AND try_strptime(fy_bgn_dt, '%m/%d/%Y') IS NOT NULL, FALSE) AS bad_start,
         NOT COALESCE(regexp_full_match(fy_end_dt, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                      AND try_strptime(fy_end_dt, '%m/%d/%Y') IS NOT NULL, FALSE) AS bad_end
  FROM report_index
)
SELECT * FROM r WHERE bad_start OR bad_end
"""

QUARANTINE_BAD_CELL_VALUES = """
SELECT DISTINCT rpt_rec_num, wksht_cd, line_num, clmn_num, itm_val_num, form_version, file_year
FROM cell_numbers
WHERE NOT COALESCE(regexp_full_match(trim(itm_val_num), '[+-]?[0-9]+(\\.[0-9]+)?'), FALSE)
"""

VERSION_COVERAGE = """
SELECT file_year,
       CASE WHEN count(*) FILTER (WHERE form_version = 1996) > 0 THEN count(*) FILTER (WHERE form_version = 1996) END AS count_1996,
       CASE WHEN count(*) FILTER (WHERE form_version = 2010) > 0 THEN count(*) FILTER (WHERE form_version = 2010) END AS count_2010
FROM (SELECT file_year, form_version FROM wide_reports_1996 UNION ALL SELECT file_year, form_version FROM wide_reports_2010)
GROUP BY file_year
"""

REPORTS_PER_FISCAL_YEAR = "SELECT fyear, count(*) AS reports FROM harmonized_reports GROUP BY fyear"

DUPLICATE_REPORTS_PER_YEAR = """
SELECT fyear, CAST(sum(CASE WHEN n > 1 THEN n ELSE 0 END) AS BIGINT) AS duplicates
FROM (SELECT provider_number, fyear, count(*) AS n FROM harmonized_reports
      WHERE fyear BETWEEN 2008 AND 2015 GROUP BY provider_number, fyear)
GROUP BY fyear
"""

DUPLICATE_HOSPITALS_PER_YEAR = """
SELECT fyear, count(*) FILTER (WHERE n > 1) AS hospitals
FROM (SELECT provider_number, fyear, count(*) AS n FROM harmonized_reports
      WHERE fyear BETWEEN 2008 AND 2015 GROUP BY provider_number, fyear)
GROUP BY fyear
"""

PANEL_ROWS_PER_YEAR = f"SELECT year, count(*) AS hosp_count FROM hospital_panel WHERE {_PANEL_WINDOW} GROUP BY year"

DISTINCT_HOSPITALS = f"SELECT count(DISTINCT provider_number) AS hospitals FROM hospital_panel WHERE {_PANEL_WINDOW}"

CONSOLIDATION_TIER_COUNTS = """
SELECT year, source, count(DISTINCT provider_number) AS hospital_years, count(*) AS panel_rows
FROM hospital_panel GROUP BY year, source
"""

TIED_PRIMARY_REPORTS = """
SELECT provider_number, year, count(*) AS n_rows
FROM hospital_panel WHERE source = 'primary report'
GROUP BY provider_number, year HAVING count(*) > 1
"""

ORPHAN_CELLS_BY_FILE = """
WITH cells AS (
  SELECT DISTINCT * FROM (
    SELECT rpt_rec_num, wksht_cd, line_num, clmn_num, itm_val_num, form_version, file_year, 'numeric' AS kind FROM cell_numbers
    UNION ALL
    SELECT rpt_rec_num, wksht_cd, line_num, clmn_num, itm_val_num, form_version, file_year, 'alpha' AS kind FROM cell_texts)
)
SELECT form_version, file_year, kind, count(*) AS cells, count(DISTINCT rpt_rec_num) AS reports
FROM cells c
WHERE NOT EXISTS (SELECT 1 FROM report_index r WHERE r.form_version = c.form_version AND r.rpt_rec_num = c.rpt_rec_num)
GROUP BY form_version, file_year, kind
"""

DUPLICATE_MAPPED_CELLS = """
SELECT form_version, rpt_rec_num, variable, count(*) AS n_values
FROM (SELECT DISTINCT form_version, rpt_rec_num, variable, itm_val_num FROM mapped_cells m
      WHERE EXISTS (SELECT 1 FROM report_index r WHERE r.form_version = m.form_version AND r.rpt_rec_num = m.rpt_rec_num))
GROUP BY form_version, rpt_rec_num, variable HAVING count(*) > 1
"""

FIELD_FILL_RATES = """
WITH reports AS (
  SELECT DISTINCT form_version, rpt_rec_num, file_year FROM report_index
  WHERE (form_version = 1996 AND file_year BETWEEN 1998 AND 2011) OR (form_version = 2010 AND file_year BETWEEN 2010 AND 2017)
), vars AS (
  SELECT DISTINCT form_version, variable FROM field_map
), filled AS (
  SELECT DISTINCT form_version, rpt_rec_num, variable FROM mapped_cells
  WHERE num_value IS NOT NULL OR text_value IS NOT NULL
)
SELECT r.form_version, r.file_year, v.variable, count(*) AS reports, count(f.variable) AS filled,
       count(f.variable) / count(*) AS fill_rate
FROM reports r JOIN vars v ON r.form_version = v.form_version
LEFT JOIN filled f ON f.form_version = r.form_version AND f.rpt_rec_num = r.rpt_rec_num AND f.variable = v.variable
GROUP BY r.form_version, r.file_year, v.variable
"""

CROSS_FORM_FILINGS = """
SELECT provider_number, fyear,
       count(DISTINCT report) FILTER (WHERE form_version = 1996) AS reports_1996,
       count(DISTINCT report) FILTER (WHERE form_version = 2010) AS reports_2010
FROM harmonized_reports WHERE fyear IS NOT NULL
GROUP BY provider_number, fyear
HAVING count(DISTINCT report) FILTER (WHERE form_version = 1996) > 0
   AND count(DISTINCT report) FILTER (WHERE form_version = 2010) > 0
"""

PRICE_SCREEN_PANEL = "SELECT * FROM price_screen_panel"

SCREENING_DROP_COUNTS = f"""
WITH priced AS (
  SELECT year, beds, tot_discharges - mcare_discharges AS price_denom,
         (ip_charges + icu_charges + ancillary_charges)
           * (1 - CASE WHEN tot_charges <> 0 THEN tot_discounts / tot_charges END) - tot_mcare_payment AS price_num
  FROM hospital_panel WHERE {_PANEL_WINDOW}
), tagged AS (
  SELECT year,
         CASE WHEN NOT coalesce(price_denom > 100, false) THEN 'denominator'
              WHEN NOT coalesce(price_num > 0, false) THEN 'numerator'
              WHEN NOT coalesce(CASE WHEN price_denom <> 0 THEN price_num / price_denom END < 100000, false) THEN 'price'
              WHEN NOT coalesce(beds > 30, false) THEN 'beds' END AS failed
  FROM priced
)
SELECT year, count(*) AS panel_rows,
       count(*) FILTER (WHERE failed = 'denominator') AS low_denominator,
       count(*) FILTER (WHERE failed = 'numerator') AS nonpositive_numerator,
       count(*) FILTER (WHERE failed = 'price') AS high_price,
       count(*) FILTER (WHERE failed = 'beds') AS few_beds,
       count(*) FILTER (WHERE failed IS NULL) AS kept
FROM tagged GROUP BY year
"""

MEAN_PRICE_BY_YEAR_PENALTY = "SELECT year, penalty, avg(price) AS mean_price, count(*) AS n FROM price_screen_panel GROUP BY year, penalty"

PENALTY_RATE_BY_YEAR = """
SELECT year, avg(penalty) AS penalty_rate, avg(hrrp_penalty) AS hrrp_rate, count(*) AS n
FROM price_screen_panel GROUP BY year
"""

CHARGE_TRIM_BOUNDS = f"""
SELECT year, quantile_cont(tot_charges, 0.01) AS p01, quantile_cont(tot_charges, 0.99) AS p99, count(*) AS n
FROM hospital_panel WHERE {_PANEL_WINDOW} AND tot_charges IS NOT NULL GROUP BY year
"""

TRIMMED_LOG_CHARGES = "SELECT * FROM trimmed_log_charges"

MEDIAN_LOG_CHARGE_BY_YEAR = """
SELECT year, median(log_charge) AS median_log_charge, count(*) AS n FROM trimmed_log_charges GROUP BY year
"""

MEDIAN_PRICE_BY_YEAR = "SELECT year, median(price) AS median_price, count(*) AS n FROM price_screen_panel GROUP BY year"

_DENSITY = """
WITH v AS ({values}),
st AS (
  SELECT year, count(*) AS n, stddev_samp(val) AS s, min(val) AS mn, max(val) AS mx, median(val) AS med
  FROM v GROUP BY year
), g AS (
  SELECT st.*, CAST(p.point AS INTEGER) AS point,
         CASE WHEN p.point = 100 THEN st.mx ELSE st.mn + (p.point - 1) * (st.mx - st.mn) / 99 END AS x,
         st.s * pow(st.n, -0.2) AS h
  FROM st, range(1, 101) AS p(point)
)
SELECT g.year, g.point, g.x,
       CASE WHEN g.h > 0 THEN sum(exp(-0.5 * pow((g.x - v.val) / g.h, 2))) / (g.n * g.h * sqrt(2 * pi())) END AS density,
       g.n, g.mn AS min_value, g.mx AS max_value, g.med AS median_value
FROM g JOIN v ON g.year = v.year
GROUP BY g.year, g.point, g.x, g.h, g.n, g.mn, g.mx, g.med
"""

LOG_CHARGE_DENSITY_BY_YEAR = _DENSITY.format(values="SELECT year, log_charge AS val FROM trimmed_log_charges WHERE log_charge IS NOT NULL")
PRICE_DENSITY_BY_YEAR = _DENSITY.format(values="SELECT year, price AS val FROM price_screen_panel WHERE price IS NOT NULL")

BED_QUARTILE_SAMPLE = "SELECT * FROM bed_quartile_sample"

BED_QUARTILE_CUTPOINTS = """
WITH s AS (SELECT * FROM price_screen_panel WHERE year = 2012),
q AS (
  SELECT quantile_cont(beds, 0.25) AS q1, quantile_cont(beds, 0.5) AS q2, quantile_cont(beds, 0.75) AS q3,
         max(beds) AS q4, count(*) AS n
  FROM s
)
SELECT q1, q2, q3, q4, n, (SELECT count(*) FROM s WHERE s.beds = q.q3) AS n_at_q3 FROM q
"""

_BINS = """
WITH s AS (SELECT * FROM price_screen_panel WHERE year = 2012),
q AS (SELECT quantile_cont(beds, 0.25) AS q1, quantile_cont(beds, 0.5) AS q2, quantile_cont(beds, 0.75) AS q3, max(beds) AS q4 FROM s),
b AS (
  SELECT s.provider_number, s.year, s.beds, s.price, s.penalty,
         CASE WHEN s.beds < q.q1 THEN 1
              WHEN s.beds >= q.q1 AND s.beds < q.q2 THEN 2
              WHEN s.beds >= q.q2 AND s.beds < q.q3 THEN 3
              WHEN {top} THEN 4 END AS bed_quart
  FROM s, q
)
SELECT provider_number, year, beds, price, penalty, CAST(bed_quart AS INTEGER) AS bed_quart FROM b WHERE bed_quart IS NOT NULL
"""

BED_QUARTILES_DROP_MAX = _BINS.format(top="s.beds > q.q3 AND s.beds < q.q4")
BED_QUARTILES_CLOSED = _BINS.format(top="s.beds >= q.q3")

MEAN_PRICE_BY_PENALTY = "SELECT penalty, avg(price) AS mean_price, count(*) AS n FROM bed_quartile_sample GROUP BY penalty"

MEAN_PRICE_BY_QUARTILE_PENALTY = """
SELECT bed_quart, avg(price) FILTER (WHERE penalty = 0) AS price_0, avg(price) FILTER (WHERE penalty = 1) AS price_1
FROM bed_quartile_sample GROUP BY bed_quart
"""

ARM_COUNTS_BY_QUARTILE = """
SELECT CAST(g.bed_quart AS INTEGER) AS bed_quart, CAST(g.penalty AS INTEGER) AS penalty, count(s.price) AS n
FROM (SELECT q.range AS bed_quart, p.range AS penalty FROM range(1, 5) q, range(0, 2) p) g
LEFT JOIN bed_quartile_sample s ON s.bed_quart = g.bed_quart AND s.penalty = g.penalty
GROUP BY g.bed_quart, g.penalty
"""

_STRATIFIED = """
WITH per AS (
  SELECT {by} bed_quart, count(*) AS n_s, count(*) FILTER (WHERE penalty = 1) AS n_t, count(*) FILTER (WHERE penalty = 0) AS n_c,
         avg(price) FILTER (WHERE penalty = 1) - avg(price) FILTER (WHERE penalty = 0) AS diff
  FROM {source} GROUP BY {by} bed_quart
)
SELECT {by} CASE WHEN count(*) FILTER (WHERE diff IS NULL) = 0 THEN sum(n_s * diff) / sum(n_s) END AS ate,
       {tail}
FROM per {group}
"""

STRATIFIED_MEAN_DIFFERENCE = _STRATIFIED.format(
    by="", source="bed_quartile_sample", tail="CAST(sum(n_s) AS BIGINT) AS n, count(*) AS strata", group=""
)

ATE_BY_YEAR = """
WITH s AS (SELECT * FROM price_screen_panel),
q AS (SELECT year, quantile_cont(beds, 0.25) AS q1, quantile_cont(beds, 0.5) AS q2, quantile_cont(beds, 0.75) AS q3 FROM s GROUP BY year),
b AS (
  SELECT s.year, s.price, s.penalty,
         CASE WHEN s.beds < q.q1 THEN 1 WHEN s.beds >= q.q1 AND s.beds < q.q2 THEN 2
              WHEN s.beds >= q.q2 AND s.beds < q.q3 THEN 3 WHEN s.beds > q.q3 THEN 4 END AS bed_quart
  FROM s JOIN q ON s.year = q.year
), per AS (
  SELECT year, bed_quart, count(*) AS n_s, count(*) FILTER (WHERE penalty = 1) AS n_t, count(*) FILTER (WHERE penalty = 0) AS n_c,
         avg(price) FILTER (WHERE penalty = 1) - avg(price) FILTER (WHERE penalty = 0) AS diff
  FROM b WHERE bed_quart IS NOT NULL GROUP BY year, bed_quart
)
SELECT year, CASE WHEN count(*) FILTER (WHERE diff IS NULL) = 0 THEN sum(n_s * diff) / sum(n_s) END AS ate,
       CAST(sum(n_c) AS BIGINT) AS n_control, CAST(sum(n_t) AS BIGINT) AS n_treated
FROM per GROUP BY year
"""

PROPENSITY_SCORES = "SELECT provider_number, bed_quart, penalty, price, ps FROM ipw_weights"
IPW_WEIGHTS = "SELECT * FROM ipw_weights"

IPW_MEAN_DIFFERENCE = """
WITH a AS (
  SELECT CASE WHEN count(*) FILTER (WHERE penalty = 1 AND ipw IS NULL) = 0
              THEN sum(ipw * price) FILTER (WHERE penalty = 1) / sum(ipw) FILTER (WHERE penalty = 1) END AS mean_treated,
         CASE WHEN count(*) FILTER (WHERE penalty = 0 AND ipw IS NULL) = 0
              THEN sum(ipw * price) FILTER (WHERE penalty = 0) / sum(ipw) FILTER (WHERE penalty = 0) END AS mean_control
  FROM ipw_weights
)
SELECT mean_treated, mean_control, mean_treated - mean_control AS ate FROM a
"""

IPW_WEIGHTED_REGRESSION = """
WITH w AS (SELECT * FROM ipw_weights WHERE ipw IS NOT NULL AND price IS NOT NULL),
m AS (
  SELECT sum(ipw) AS s0, sum(ipw * penalty) AS s1, sum(ipw * price) AS sy, sum(ipw * penalty * price) AS s1y, count(*) AS n FROM w
), b AS (
  SELECT *, CASE WHEN s1 * (s0 - s1) <> 0 THEN (s0 * s1y - s1 * sy) / (s0 * s1 - s1 * s1) END AS beta_d,
         CASE WHEN s0 <> s1 THEN (sy - s1y) / (s0 - s1) END AS beta_0,
         CASE WHEN s1 * (s0 - s1) <> 0 THEN s0 / (s0 * s1 - s1 * s1) END AS b_dd
  FROM m
)
SELECT b.beta_d AS ate, sqrt(b.b_dd * sum(w.ipw * pow(w.price - b.beta_0 - b.beta_d * w.penalty, 2)) / (b.n - 2)) AS std_error, b.n
FROM w, b WHERE b.s1 * (b.s0 - b.s1) <> 0 GROUP BY b.beta_d, b.beta_0, b.b_dd, b.n
"""

STREAMING_DUPLICATE_FILINGS = """
WITH r AS (
  SELECT DISTINCT form_version, rpt_rec_num, prvdr_num,
         CAST(year(CASE WHEN regexp_full_match(fy_end_dt, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                        THEN CAST(try_strptime(fy_end_dt, '%m/%d/%Y') AS DATE) END) AS INTEGER) AS fyear
  FROM report_index
), g AS (
  SELECT fyear, prvdr_num, count(*) AS n FROM r WHERE fyear BETWEEN 2008 AND 2015 GROUP BY fyear, prvdr_num
)
SELECT fyear, count(*) FILTER (WHERE n > 1) AS hospitals, CAST(COALESCE(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS reports
FROM g GROUP BY fyear
"""

INCREMENTAL_FILING_INGEST = """
SELECT report, provider_number, npi, status, fy_start, fy_end, date_processed, date_created, file_year, form_version,
       beds, tot_charges, tot_discounts, tot_operating_exp, ip_charges, icu_charges, ancillary_charges, tot_discharges,
       mcare_discharges, mcaid_discharges, tot_mcare_payment, secondary_mcare_payment,
       CAST(NULL AS DOUBLE) AS hvbp_payment, CAST(NULL AS DOUBLE) AS hrrp_payment, street, city, state, zip, county
FROM wide_reports_1996
UNION ALL
SELECT * FROM wide_reports_2010
"""

HOSPITAL_DIRECTORY = "SELECT * FROM hospital_directory"

MARKET_CONCENTRATION = f"""
WITH competing AS (
  SELECT provider_number, year, avg(tot_discharges) AS size, max(fy_end) AS fy_end
  FROM hospital_panel WHERE {_PANEL_WINDOW} GROUP BY provider_number, year HAVING avg(tot_discharges) > 0
), priced AS (
  SELECT provider_number, year, avg(price) AS price FROM price_screen_panel GROUP BY provider_number, year
), placed AS (
  SELECT d.state, d.county, c.year, c.size, p.price,
         100 * c.size / sum(c.size) OVER (PARTITION BY d.state, d.county, c.year) AS share
  FROM competing c JOIN hospital_directory d
    ON d.provider_number = c.provider_number AND c.fy_end >= d.valid_from AND c.fy_end <= coalesce(d.valid_to, DATE '9999-12-31')
  LEFT JOIN priced p ON p.provider_number = c.provider_number AND p.year = c.year
  WHERE d.state IS NOT NULL AND d.county IS NOT NULL
)
SELECT state, county, year, count(*) AS hospitals, sum(share * share) AS hhi, avg(price) AS mean_price
FROM placed GROUP BY state, county, year
"""

LINKED_PROVIDER_NUMBERS = """
WITH RECURSIVE carried AS (
  SELECT DISTINCT prvdr_num, trim(npi) AS id FROM report_index WHERE regexp_full_match(trim(npi), '[0-9]{10}')
), links AS (
  SELECT DISTINCT a.prvdr_num AS a, b.prvdr_num AS b FROM carried a JOIN carried b USING (id)
), reached AS (
  SELECT DISTINCT prvdr_num AS a, prvdr_num AS b FROM report_index
  UNION
  SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b
), grouped AS (
  SELECT a AS provider_number, min(b) AS hospital, count(*) AS provider_numbers FROM reached GROUP BY a
), ends AS (
  SELECT prvdr_num, CASE WHEN regexp_full_match(fy_end_dt, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                         THEN CAST(try_strptime(fy_end_dt, '%m/%d/%Y') AS DATE) END AS fy_end
  FROM report_index
)
SELECT provider_number, hospital, provider_numbers, min(fy_end) AS first_end, max(fy_end) AS last_end
FROM grouped JOIN ends ON prvdr_num = provider_number GROUP BY provider_number, hospital, provider_numbers
"""

FILING_GAPS = """
WITH periods AS (
  SELECT DISTINCT provider_number, form_version, report, fy_start, fy_end FROM harmonized_reports WHERE fy_start <= fy_end
), covered AS (
  SELECT provider_number, day, count(*) AS reports
  FROM (SELECT provider_number, CAST(unnest(generate_series(fy_start, fy_end, INTERVAL 1 DAY)) AS DATE) AS day FROM periods)
  GROUP BY provider_number, day
), every_day AS (
  SELECT provider_number, CAST(unnest(generate_series(min(fy_start), max(fy_end), INTERVAL 1 DAY)) AS DATE) AS day
  FROM periods GROUP BY provider_number
), counted AS (
  SELECT provider_number, day, coalesce(reports, 0) AS reports,
         CASE WHEN reports IS NULL THEN 'gap' WHEN reports > 1 THEN 'overlap' END AS kind
  FROM every_day LEFT JOIN covered USING (provider_number, day)
), runs AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY provider_number, kind ORDER BY day) AS INTEGER) AS run
  FROM counted WHERE kind IS NOT NULL
)
SELECT provider_number, min(day) AS first_day, max(day) AS last_day, kind, CAST(count(*) AS INTEGER) AS days, max(reports) AS reports
FROM runs GROUP BY provider_number, kind, run
"""

COORDINATE_CATALOGUE = """
WITH cells AS (
  SELECT *, 'numeric' AS kind FROM cell_numbers UNION ALL BY NAME SELECT *, 'alpha' AS kind FROM cell_texts
), filed AS (
  SELECT form_version, kind, wksht_cd, line_num, clmn_num, rpt_rec_num, itm_val_num, min(file_year) AS first_year, max(file_year) AS last_year,
         CASE WHEN kind = 'numeric' AND regexp_full_match(trim(itm_val_num), '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST(trim(itm_val_num) AS DOUBLE) END AS value
  FROM cells c SEMI JOIN report_index r ON r.form_version = c.form_version AND r.rpt_rec_num = c.rpt_rec_num
  WHERE trim(itm_val_num) <> '' GROUP BY ALL
), totals AS (
  SELECT form_version, count(DISTINCT rpt_rec_num) AS n FROM report_index GROUP BY form_version
)
SELECT f.form_version, f.kind, f.wksht_cd, f.line_num, f.clmn_num,
       (SELECT min(m.variable) FROM field_map m WHERE m.form_version = f.form_version AND m.kind = f.kind
          AND m.wksht_cd = f.wksht_cd AND m.line_num = f.line_num AND m.clmn_num = f.clmn_num) AS variable,
       count(DISTINCT f.rpt_rec_num) AS reports, count(DISTINCT f.rpt_rec_num) / any_value(t.n) AS share,
       min(f.first_year) AS first_year, max(f.last_year) AS last_year, count(DISTINCT f.itm_val_num) AS distinct_values,
       min(f.value) AS minimum, median(f.value) AS median, max(f.value) AS maximum
FROM filed f JOIN totals t ON t.form_version = f.form_version
GROUP BY f.form_version, f.kind, f.wksht_cd, f.line_num, f.clmn_num
"""

QUERIES = {
    "extract_reports_1996": EXTRACT_REPORTS_1996,
    "extract_reports_2010": EXTRACT_REPORTS_2010,
    "harmonize_reports": HARMONIZE_REPORTS,
    "build_hospital_panel": BUILD_HOSPITAL_PANEL,
    "build_hospital_panel_skipping_nulls": BUILD_HOSPITAL_PANEL_SKIPPING_NULLS,
    "report_tier_assignment": REPORT_TIER_ASSIGNMENT,
    "mapped_cells_long": MAPPED_CELLS_LONG,
    "quarantine_bad_report_dates": QUARANTINE_BAD_REPORT_DATES,
    "quarantine_bad_cell_values": QUARANTINE_BAD_CELL_VALUES,
    "version_coverage": VERSION_COVERAGE,
    "reports_per_fiscal_year": REPORTS_PER_FISCAL_YEAR,
    "duplicate_reports_per_year": DUPLICATE_REPORTS_PER_YEAR,
    "duplicate_hospitals_per_year": DUPLICATE_HOSPITALS_PER_YEAR,
    "panel_rows_per_year": PANEL_ROWS_PER_YEAR,
    "distinct_hospitals": DISTINCT_HOSPITALS,
    "consolidation_tier_counts": CONSOLIDATION_TIER_COUNTS,
    "tied_primary_reports": TIED_PRIMARY_REPORTS,
    "orphan_cells_by_file": ORPHAN_CELLS_BY_FILE,
    "duplicate_mapped_cells": DUPLICATE_MAPPED_CELLS,
    "field_fill_rates": FIELD_FILL_RATES,
    "cross_form_filings": CROSS_FORM_FILINGS,
    "price_screen_panel": PRICE_SCREEN_PANEL,
    "screening_drop_counts": SCREENING_DROP_COUNTS,
    "mean_price_by_year_penalty": MEAN_PRICE_BY_YEAR_PENALTY,
    "penalty_rate_by_year": PENALTY_RATE_BY_YEAR,
    "charge_trim_bounds": CHARGE_TRIM_BOUNDS,
    "trimmed_log_charges": TRIMMED_LOG_CHARGES,
    "median_log_charge_by_year": MEDIAN_LOG_CHARGE_BY_YEAR,
    "median_price_by_year": MEDIAN_PRICE_BY_YEAR,
    "log_charge_density_by_year": LOG_CHARGE_DENSITY_BY_YEAR,
    "price_density_by_year": PRICE_DENSITY_BY_YEAR,
    "bed_quartile_sample": BED_QUARTILE_SAMPLE,
    "bed_quartile_cutpoints": BED_QUARTILE_CUTPOINTS,
    "bed_quartiles_drop_max": BED_QUARTILES_DROP_MAX,
    "bed_quartiles_closed": BED_QUARTILES_CLOSED,
    "mean_price_by_penalty": MEAN_PRICE_BY_PENALTY,
    "mean_price_by_quartile_penalty": MEAN_PRICE_BY_QUARTILE_PENALTY,
    "arm_counts_by_quartile": ARM_COUNTS_BY_QUARTILE,
    "stratified_mean_difference": STRATIFIED_MEAN_DIFFERENCE,
    "ate_by_year": ATE_BY_YEAR,
    "propensity_scores": PROPENSITY_SCORES,
    "ipw_weights": IPW_WEIGHTS,
    "ipw_mean_difference": IPW_MEAN_DIFFERENCE,
    "ipw_weighted_regression": IPW_WEIGHTED_REGRESSION,
    "incremental_filing_ingest": INCREMENTAL_FILING_INGEST,
    "streaming_panel_refresh": BUILD_HOSPITAL_PANEL,
    "streaming_duplicate_filings": STREAMING_DUPLICATE_FILINGS,
    "hospital_directory": HOSPITAL_DIRECTORY,
    "market_concentration": MARKET_CONCENTRATION,
    "linked_provider_numbers": LINKED_PROVIDER_NUMBERS,
    "filing_gaps": FILING_GAPS,
    "coordinate_catalogue": COORDINATE_CATALOGUE,
}


@lru_cache(maxsize=None)
def stage_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip()


def _uses(sql: str, name: str) -> bool:
    return re.search(rf"\b{name}\b", sql) is not None


def statement(final_sql: str) -> str:
    """``final_sql`` with every stage it reads, directly or through other stages, defined before it."""
    needed: set[str] = set()
    frontier = [final_sql]
    while frontier:
        text = frontier.pop()
        for name in STAGES:
            if name not in needed and _uses(text, name):
                needed.add(name)
                frontier.append(stage_sql(name))
    ordered = [n for n in STAGES if n in needed]
    final = final_sql.strip()
    if not ordered:
        return final
    ctes = ",\n".join(f"{n} AS (\n{stage_sql(n)}\n)" for n in ordered)
    if re.match(r"(?i)^with\s", final):
        # The final statement's own common table expressions follow the stages.
        return f"WITH {ctes},\n{final[4:].lstrip()}"
    return f"WITH {ctes}\n{final}"


def reference_sql() -> dict[str, str]:
    """Job name to a complete DuckDB statement over the raw-table views."""
    return {name: statement(sql) for name, sql in QUERIES.items()}
