"""DataFrame-in, DataFrame-out operators of the cost-report pipeline."""

from costpanel.operators.consolidate import assign_tiers, consolidate_periods
from costpanel.operators.extract import extract_fields, extract_from_mapped, mapped_cells, mapped_variables, report_headers
from costpanel.operators.harmonize import harmonize
from costpanel.operators.pricing import estimate_price, flag_penalty, screen_panel, screen_prices, trim_by_group
from costpanel.operators.strata import center, one_hot, quantile_cutpoints, quartile_bin, quartile_sample

__all__ = [
    "assign_tiers",
    "center",
    "consolidate_periods",
    "estimate_price",
    "extract_fields",
    "extract_from_mapped",
    "flag_penalty",
    "harmonize",
    "mapped_cells",
    "mapped_variables",
    "one_hot",
    "quantile_cutpoints",
    "quartile_bin",
    "quartile_sample",
    "report_headers",
    "screen_panel",
    "screen_prices",
    "trim_by_group",
]
