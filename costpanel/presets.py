"""Hospital cost-report presets: variable names, form layouts and rule thresholds.

The operators in this package take column names and thresholds as parameters;
this module holds the values used for Medicare hospital cost reports so the
jobs in :mod:`costpanel.plans` can pass them in one place.
"""

from __future__ import annotations

# Form versions and the yearly file folders each one is published in.
FORM_1996 = 1996
FORM_2010 = 2010
FORM_FILE_YEARS = {FORM_1996: (1998, 2011), FORM_2010: (2010, 2017)}

# Numeric variables in output order; hvbp_payment and hrrp_payment exist on the 2010 form only.
NUMERIC_VARIABLES = [
    "beds",
    "tot_charges",
    "tot_discounts",
    "tot_operating_exp",
    "ip_charges",
    "icu_charges",
    "ancillary_charges",
    "tot_discharges",
    "mcare_discharges",
    "mcaid_discharges",
    "tot_mcare_payment",
    "secondary_mcare_payment",
    "hvbp_payment",
    "hrrp_payment",
]
FORM_2010_ONLY = ["hvbp_payment", "hrrp_payment"]

# Address variables, read from text cells, in output order.
ALPHA_VARIABLES = ["street", "city", "state", "zip", "county"]

# Measures rolled up by summing: every numeric variable except beds.
SUMMED_MEASURES = [v for v in NUMERIC_VARIABLES if v != "beds"]
# Payments that are zero-filled before a roll-up.
ZERO_FILLED = ["hvbp_payment", "hrrp_payment"]

# Report-index columns kept in the wide report table, as (index column, output name).
REPORT_HEADER = [
    ("rpt_rec_num", "report"),
    ("prvdr_num", "provider_number"),
    ("npi", "npi"),
    ("rpt_stus_cd", "status"),
    ("fy_bgn_dt", "fy_start"),
    ("fy_end_dt", "fy_end"),
    ("proc_dt", "date_processed"),
    ("fi_creat_dt", "date_created"),
]
DATE_COLUMNS = ["fy_start", "fy_end", "date_processed", "date_created"]

# Consolidation tiers, as labelled in the panel's source column.
TIER_UNIQUE = "unique reports"
TIER_TOTAL = "total for year"
TIER_PRIMARY = "primary report"
TIER_WEIGHTED = "weighted_average"
TIER_DISCARDED = "discarded"
TIER_DROPPED = "dropped"

# Consolidation thresholds in days.
MAX_TOTAL_DAYS = 370
FULL_YEAR_DAYS = 360

# Analysis window and estimation year.
PANEL_YEARS = (2008, 2015)
SAMPLE_YEAR = 2012

# Price screen thresholds.
MIN_PRICE_DENOM = 100.0
MAX_PRICE = 100000.0
MIN_BEDS = 30.0

# Charge trimming percentiles.
TRIM_LOW = 0.01
TRIM_HIGH = 0.99

# Bed-size strata: quartile cut points and the indicator columns used as covariates.
BED_QUARTILE_PROBS = [0.25, 0.5, 0.75]
STRATUM_DUMMIES = ["bed_size1", "bed_size2", "bed_size3", "bed_size4"]
COVARIATES = ["bed_size1", "bed_size2", "bed_size3"]

# Kernel density grid size.
DENSITY_POINTS = 100


def form_variables(form_version: int) -> list[str]:
    """Output variables of a form in table order: numeric first, then address."""
    numeric = [v for v in NUMERIC_VARIABLES if form_version == FORM_2010 or v not in FORM_2010_ONLY]
    return numeric + ALPHA_VARIABLES


def wide_columns(form_version: int | None = None) -> list[str]:
    """Columns of the wide report table; ``None`` gives the union of both forms."""
    header = [name for _, name in REPORT_HEADER] + ["file_year", "form_version"]
    return header + form_variables(FORM_2010 if form_version is None else form_version)


PANEL_COLUMNS = (
    ["provider_number", "year"]
    + DATE_COLUMNS
    + NUMERIC_VARIABLES
    + ALPHA_VARIABLES
    + ["source"]
)
