"""Average-treatment-effect estimators: matching, weighting, regression and stratified contrasts.

Work over rows is always a Spark aggregate; the driver receives sufficient
statistics whose size does not grow with the data (k x k Gram matrices, or
per-cell sums over a checked, bounded number of covariate cells).
"""

from costpanel.estimators.linear import LinearFit, SingularDesign, wls
from costpanel.estimators.logit import propensity_scores
from costpanel.estimators.matching import match_ate, matched_potential_outcomes
from costpanel.estimators.regression import interacted_ols
from costpanel.estimators.stratified import stratified_difference, stratum_means
from costpanel.estimators.weighting import add_ipw, weighted_mean_difference, weighted_regression

__all__ = [
    "LinearFit",
    "SingularDesign",
    "add_ipw",
    "interacted_ols",
    "match_ate",
    "matched_potential_outcomes",
    "propensity_scores",
    "stratified_difference",
    "stratum_means",
    "weighted_mean_difference",
    "weighted_regression",
    "wls",
]
