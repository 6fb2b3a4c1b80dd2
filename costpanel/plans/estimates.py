"""Estimation jobs: the 2012 bed-size-stratified sample and the penalty's effect on price.

Y is ``price``, D is ``penalty`` and X the bed-size quartile indicators. Every
estimator reads the stored sample; one-row results are returned as DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costpanel import presets
from costpanel.estimators.categories import effect_given_categories
from costpanel.estimators.linear import SingularDesign
from costpanel.estimators.logit import propensity_scores as fit_scores
from costpanel.estimators.matching import EmptyArm, match_ate, matched_potential_outcomes as matched_outcomes
from costpanel.estimators.nearest import matched_controls
from costpanel.estimators.regression import interacted_ols
from costpanel.estimators.stratified import stratified_difference
from costpanel.estimators.trends import group_gaps
from costpanel.estimators.weighting import add_ipw, weighted_mean_difference, weighted_regression
from costpanel.estimators.within import within_effect
from costpanel.operators import summaries
from costpanel.operators.strata import quartile_sample
from costpanel.plans.workspace import shared_workspace
from costpanel.sources.sinks import write_parquet

Y, D = "price", "penalty"
X = presets.COVARIATES
EFFECT_SCHEMA = "ate double, std_error double, n bigint"
OUTCOME_SCHEMA = "mean_treated double, mean_control double, ate double"


def _sample(spark: SparkSession, input_dir: str) -> DataFrame:
    return shared_workspace(spark, input_dir).sample()


def _year_rows(spark: SparkSession, input_dir: str, year: int = presets.SAMPLE_YEAR) -> DataFrame:
    return shared_workspace(spark, input_dir).screened().where(F.col("year") == year)


def _one_row(spark: SparkSession, values: tuple, schema: str) -> DataFrame:
    return spark.createDataFrame([values], schema)


def bed_quartile_sample(spark: SparkSession, input_dir: str) -> DataFrame:
    """The stored 2012 estimation sample with bed-size quartile cut points, strata and indicators."""
    return _sample(spark, input_dir)


def bed_quartile_cutpoints(spark: SparkSession, input_dir: str) -> DataFrame:
    """2012 bed-size quartile cut points, maximum, row count and rows sitting exactly on q3; n = 0 without rows."""
    beds = _year_rows(spark, input_dir).where("beds IS NOT NULL").groupBy("beds").agg(F.count(F.lit(1)).alias("n"))
    # hospitals share few bed counts, so the counts per value are small however many rows there are
    probs = F.array(*[F.lit(p) for p in presets.BED_QUARTILE_PROBS])
    whole = beds.agg(
        F.percentile("beds", probs, F.col("n")).alias("q"),
        F.max("beds").alias("q4"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
        F.collect_list(F.struct("beds", "n")).alias("counts"),
    )
    at_q3 = F.aggregate("counts", F.lit(0).cast("bigint"), lambda sum_, x: sum_ + F.when(x["beds"] == F.col("q")[2], x["n"]).otherwise(0))
    return whole.select(*[F.col("q")[i].alias(f"q{i + 1}") for i in range(3)], "q4", "n", at_q3.alias("n_at_q3"))


def approx_bed_quartile_cutpoints(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate 2012 bed-size quartiles (rank error within 1% of n), exact maximum and count; n = 0 without rows."""
    rows = _year_rows(spark, input_dir)
    q = summaries.approx_quantiles(rows, "beds", [], presets.BED_QUARTILE_PROBS, ["q1", "q2", "q3"], rank_tolerance=0.01, maximum="q4")
    return q.select("q1", "q2", "q3", "q4", "n")


def _bins(spark: SparkSession, input_dir: str, edges: str) -> DataFrame:
    s = quartile_sample(_year_rows(spark, input_dir), edges=edges)
    return s.select("provider_number", "year", "beds", "price", "penalty", "bed_quart")


def bed_quartiles_drop_max(spark: SparkSession, input_dir: str) -> DataFrame:
    """2012 quartile assignment that also drops the largest hospitals (beds equal to the maximum)."""
    return _bins(spark, input_dir, "drop_q3_max")


def bed_quartiles_closed(spark: SparkSession, input_dir: str) -> DataFrame:
    """2012 quartile assignment with gap-free bins; no hospital is dropped."""
    return _bins(spark, input_dir, "closed")


def mean_price_by_penalty(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mean 2012 price of penalised and non-penalised hospitals in the sample."""
    return summaries.group_means(_sample(spark, input_dir), Y, [D], "mean_price")


def mean_price_by_quartile_penalty(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mean 2012 price per bed-size quartile, penalised and not side by side."""
    return summaries.mean_crosstab(_sample(spark, input_dir), Y, "bed_quart", D, [0, 1], name="price_{1}")


def arm_counts_by_quartile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Treated and control rows in each of the four strata, zero counts included."""
    counts = _sample(spark, input_dir).groupBy("bed_quart", D).agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(1, 5).select(
        F.col("id").cast("int").alias("bed_quart"), F.explode(F.array(F.lit(0), F.lit(1))).alias(D)
    )
    joined = grid.join(counts, ["bed_quart", D], "left")
    return joined.select("bed_quart", D, F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def stratified_mean_difference(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sample-weighted mean of within-stratum treated-control price differences."""
    return stratified_difference(_sample(spark, input_dir), Y, D, "bed_quart").select("ate", "n", "strata")


def ate_by_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """The stratified effect for every year 2008-2015, with quartiles recomputed per year."""
    screened = shared_workspace(spark, input_dir).screened()
    sample = quartile_sample(screened, by=["year"], edges="drop_q3")
    return stratified_difference(sample, Y, D, "bed_quart", by=["year"]).select("year", "ate", "n_control", "n_treated")


def propensity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Unpenalised logit propensity of a penalty given bed-size strata, for every sample row."""
    scored = fit_scores(_sample(spark, input_dir), D, X)
    return scored.select("provider_number", "bed_quart", D, Y, "ps")


def ipw_weights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Inverse propensity weights for every sample row (1/ps treated, 1/(1-ps) control)."""
    return add_ipw(propensity_scores(spark, input_dir), D, "ps")


def ipw_mean_difference(spark: SparkSession, input_dir: str) -> DataFrame:
    """Difference of the arms' inverse-propensity-weighted mean prices."""
    r = weighted_mean_difference(ipw_weights(spark, input_dir), Y, D, "ipw")
    return _one_row(spark, (r.mean_treated, r.mean_control, r.ate), OUTCOME_SCHEMA)


def _regression_row(spark: SparkSession, fit_fn) -> DataFrame:
    try:
        fit = fit_fn()
    except SingularDesign:
        return spark.createDataFrame([], EFFECT_SCHEMA)
    return _one_row(spark, (fit.coef(D), fit.se(D), fit.n), EFFECT_SCHEMA)


def ipw_weighted_regression(spark: SparkSession, input_dir: str) -> DataFrame:
    """IPW-weighted regression of price on penalty, classical standard error."""
    w = ipw_weights(spark, input_dir)
    return _regression_row(spark, lambda: weighted_regression(w, Y, D, "ipw", se="classical"))


def doubly_robust_ate(spark: SparkSession, input_dir: str) -> DataFrame:
    """IPW-weighted regression of price on penalty and strata, robust (HC0) standard error."""
    scored = add_ipw(fit_scores(_sample(spark, input_dir), D, X), D, "ps")
    return _regression_row(spark, lambda: weighted_regression(scored, Y, D, "ipw", x=X, se="hc0"))


def interacted_ols_ate(spark: SparkSession, input_dir: str) -> DataFrame:
    """OLS with strata and penalty-by-centred-strata interactions, classical standard error."""
    s = _sample(spark, input_dir)
    return _regression_row(spark, lambda: interacted_ols(s, Y, D, X, se="classical"))


def interacted_ols_ate_robust(spark: SparkSession, input_dir: str) -> DataFrame:
    """The interacted regression estimate with heteroskedasticity-robust (HC0) standard error."""
    s = _sample(spark, input_dir)
    return _regression_row(spark, lambda: interacted_ols(s, Y, D, X, se="hc0"))


def _matching_row(spark: SparkSession, input_dir: str, **kwargs) -> DataFrame:
    try:
        r = match_ate(_sample(spark, input_dir), Y, D, X, **kwargs)
    except EmptyArm:
        return spark.createDataFrame([], EFFECT_SCHEMA)
    return _one_row(spark, (r.ate, r.std_error, r.n), EFFECT_SCHEMA)


def matching_ate_inverse_variance(spark: SparkSession, input_dir: str) -> DataFrame:
    """One-nearest-neighbour matching ATE, inverse-variance distance, ties kept."""
    return _matching_row(spark, input_dir, metric="inverse_variance")


def matching_ate_mahalanobis(spark: SparkSession, input_dir: str) -> DataFrame:
    """One-nearest-neighbour matching ATE, Mahalanobis distance, ties kept."""
    return _matching_row(spark, input_dir, metric="mahalanobis")


def matching_ate_bias_adjusted(spark: SparkSession, input_dir: str) -> DataFrame:
    """Bias-adjusted inverse-variance matching ATE with per-arm variance standard error."""
    return _matching_row(spark, input_dir, metric="inverse_variance", bias_adjust=True, se="per_arm")


def penalized_logit_ipw_outcomes(spark: SparkSession, input_dir: str) -> DataFrame:
    """IPW potential-outcome means with an L2-penalised logit on all four strata indicators."""
    scored = fit_scores(_sample(spark, input_dir), D, presets.STRATUM_DUMMIES, l2=1.0)
    r = weighted_mean_difference(add_ipw(scored, D, "ps"), Y, D, "ipw")
    return _one_row(spark, (r.mean_treated, r.mean_control, r.ate), OUTCOME_SCHEMA)


def matched_potential_outcomes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Potential-outcome means by one-neighbour Mahalanobis matching without tie averaging.

    The first nearest neighbour is the opposite-arm row with the smallest
    (provider_number, price) among those at the minimum distance.
    """
    schema = OUTCOME_SCHEMA + ", n bigint"
    try:
        r = matched_outcomes(_sample(spark, input_dir), Y, D, X, key=["provider_number", Y], metric="mahalanobis")
    except EmptyArm:
        return spark.createDataFrame([], schema)
    return _one_row(spark, (r.mean_treated, r.mean_control, r.ate, r.n), schema)


def effects_compared(s: DataFrame) -> DataFrame:
    """The effect in a sample by two ways of matching, weighted regression and interacted regression."""
    n = s.count()
    rows = []
    for label, metric in (("INV", "inverse_variance"), ("MAH", "mahalanobis")):
        try:
            r = match_ate(s, Y, D, X, metric=metric)
            rows.append((label, r.ate, r.std_error, n))
        except EmptyArm:
            rows.append((label, None, None, n))
    w = add_ipw(fit_scores(s, D, X), D, "ps")
    for label, fn in (("IPW", lambda: weighted_regression(w, Y, D, "ipw", se="classical")), ("OLS", lambda: interacted_ols(s, Y, D, X))):
        try:
            fit = fn()
            rows.append((label, fit.coef(D), fit.se(D), n))
        except SingularDesign:
            rows.append((label, None, None, n))
    return s.sparkSession.createDataFrame(rows, "estimator string, ate double, std_error double, n bigint")


def penalty_effect_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """The comparison table: INV and MAH matching, IPW regression and interacted OLS; written out."""
    ws = shared_workspace(spark, input_dir)
    return write_parquet(effects_compared(ws.sample()), ws.new_path("penalty_effect_table"))


def penalty_effect_within_hospitals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Effect from changes within hospitals over 2008-2015, with an effect per hospital and per year."""
    first, last = presets.PANEL_YEARS
    found = within_effect(shared_workspace(spark, input_dir).screened(), Y, D, "provider_number", "year", list(range(first, last + 1)))
    return _one_row(spark, found, EFFECT_SCHEMA + ", hospitals bigint")


def matched_control_hospitals(spark: SparkSession, input_dir: str) -> DataFrame:
    """For every penalised hospital-year, the unpenalised hospitals of that year most alike in size and payer mix.

    A row per pair, with both prices. Hospitals without discharges or bed count take no part.
    """
    share = lambda part: F.when(F.col("tot_discharges") != 0, F.col(part) / F.col("tot_discharges"))
    rows = shared_workspace(spark, input_dir).screened()
    rows = rows.withColumns({"mcare_share": share("mcare_discharges"), "mcaid_share": share("mcaid_discharges")})
    pairs = matched_controls(rows, D, "year", ["beds", "mcare_share", "mcaid_share"], ["provider_number", Y])
    return pairs.select("provider_number", "year", Y, "control_provider_number", f"control_{Y}", "distance", "weight")


def penalty_effect_by_covariates(spark: SparkSession, input_dir: str) -> DataFrame:
    """The penalty's effect in 2012, holding constant nothing, bed size, then ownership and state as well.

    A hospital's ownership is that on its last report of the year. States are told apart without regard to
    case and surrounding blanks.
    """
    ws = shared_workspace(spark, input_dir)
    last = F.max(F.struct("fy_end", "form_version", F.col("report").alias("rpt_rec_num"))).alias("last")
    reports = ws.harmonized().where(F.col("fyear") == presets.SAMPLE_YEAR).groupBy("provider_number").agg(last).select("provider_number", "last.*")
    owners = ws.table("report_index").groupBy("form_version", "rpt_rec_num").agg(F.first("prvdr_ctrl_type_cd").alias("ownership"))
    owners = reports.join(owners, ["form_version", "rpt_rec_num"]).select("provider_number", "ownership")
    rows = ws.sample().join(owners, "provider_number", "left").withColumn("state", F.lower(F.regexp_replace("state", r"^\s+|\s+$", "")))
    rows = write_parquet(rows.select(Y, D, "bed_quart", "ownership", "state"), ws.new_path("sample_with_owners"))
    held = {"none": [], "beds": ["bed_quart"], "beds, ownership": ["bed_quart", "ownership"], "beds, ownership, state": ["bed_quart", "ownership", "state"]}
    found = [(name, *effect_given_categories(rows, Y, D, categories)) for name, categories in held.items()]
    return spark.createDataFrame(found, "covariates string, ate double, std_error double, parameters bigint, n bigint")


def price_trends_before_penalties(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per year, how far prices of hospitals penalised in 2012 stand from the others', compared with 2011.

    Gaps before 2012 that differ from 0 speak against reading the later ones as the penalties' effect.
    """
    ws, (first, last) = shared_workspace(spark, input_dir), presets.PANEL_YEARS
    rows = ws.screened()
    treated = rows.where(F.col("year") == presets.SAMPLE_YEAR).groupBy("provider_number").agg(F.max(D).alias("penalised"))
    rows = rows.select("provider_number", "year", Y).join(treated, "provider_number")
    found = group_gaps(rows, Y, "penalised", "provider_number", "year", list(range(first, last + 1)), presets.SAMPLE_YEAR - 1, ws.store)
    return spark.createDataFrame(found, "year int, penalised_rows bigint, other_rows bigint, gap double, std_error double")
