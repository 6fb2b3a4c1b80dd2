"""Regression adjustment: OLS of the outcome on treatment, strata and treatment-by-centred-strata.

With D interacted with covariates centred at their full-sample means, the
coefficient on D is the average treatment effect (Imbens and Wooldridge 2009).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costpanel.estimators.linear import LinearFit, wls
from costpanel.operators.strata import column_means


def interacted_ols(df: DataFrame, y: str, d: str, x: list[str], se: str = "classical") -> LinearFit:
    """OLS of ``y`` on (1, d, x, d * (x - mean x)); raises SingularDesign for a degenerate design."""
    rows = df.where(F.col(y).isNotNull() & F.col(d).isNotNull())
    for c in x:
        rows = rows.where(F.col(c).isNotNull())
    means = column_means(rows, x)
    dd = F.col(d).cast("double")
    z = {"intercept": F.lit(1.0), d: dd}
    z.update({c: F.col(c).cast("double") for c in x})
    z.update({f"{d}_x_{c}": dd * (F.col(c).cast("double") - F.lit(float(means[c] or 0.0))) for c in x})
    return wls(rows, F.col(y).cast("double"), z, None, se=se)
