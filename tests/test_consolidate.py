"""Consolidation tiers on a small hand-made set of reports covering every rule."""

import pytest
from pyspark.sql import functions as F

from costpanel.operators.consolidate import assign_tiers, consolidate_periods
from costpanel.operators.harmonize import harmonize

# (report, provider, fy_start, fy_end, beds, tot_charges, hrrp_payment, street)
ROWS = [
    (1, "010001", "01/01/2012", "12/31/2012", 100, 1000, None, "A"),
    (2, "010002", "01/01/2012", "06/30/2012", 50, 400, -10, "B1"),
    (3, "010002", "07/01/2012", "12/31/2012", 60, 600, None, "B2"),
    (4, "010003", "10/01/2011", "03/31/2012", 70, 547, None, "C1"),
    (5, "010003", "01/01/2012", "12/31/2012", 80, 900, None, "C2"),
    (6, "010004", "04/01/2011", "03/31/2012", 90, 1000, None, "D1"),
    (7, "010004", "04/01/2012", "12/31/2012", 95, 600, None, "D2"),
    (8, "010005", "01/01/2012", "06/30/2012", None, None, None, None),
    (9, "010005", "07/01/2012", "12/31/2012", 40, 500, None, "E2"),
    (10, "010006", "12/28/2011", "06/30/2012", 40, 200, None, "F1"),
    (11, "010006", "06/29/2012", "12/31/2012", 40, 400, None, "F2"),
    (12, "010007", "01/01/2012", "12/31/2012", 40, 700, None, "G1"),
    (13, "010007", "01/01/2012", "12/31/2012", 40, 800, None, "G2"),
    (14, "010008", None, "06/30/2012", 40, 100, None, "H1"),
    (15, "010008", "07/01/2012", "12/31/2012", 40, 200, None, "H2"),
    (16, "010009", "01/01/2012", None, 40, 100, None, "I"),
    (17, "010010", "12/01/2011", "01/10/2012", 40, 100, None, "J1"),
    (18, "010010", "01/06/2012", "12/31/2012", 40, 1000, None, "J2"),
]

DEFAULT = {
    ("010001", 2012, "unique reports", 100.0, 1000.0, None, "A"),
    ("010002", 2012, "total for year", 60.0, 1000.0, 10.0, "B1"),
    ("010003", 2012, "primary report", 80.0, 900.0, None, "C2"),
    ("010004", 2012, "weighted_average", 95.0, 828.482003, 0.0, "D1"),
    ("010005", 2012, "total for year", None, None, 0.0, None),
    ("010006", 2012, "weighted_average", 40.0, 300.0, 0.0, "F1"),
    ("010007", 2012, "primary report", 40.0, 700.0, None, "G1"),
    ("010007", 2012, "primary report", 40.0, 800.0, None, "G2"),
    ("010009", None, "unique reports", 40.0, 100.0, None, "I"),
    ("010010", 2012, "weighted_average", 40.0, 910.0, 0.0, "J1"),
}


@pytest.fixture(scope="module")
def harmonized(spark):
    schema = "report bigint, provider_number string, fy_start string, fy_end string, beds int, tot_charges int, hrrp_payment int, street string"
    df = spark.createDataFrame(ROWS, schema).withColumns(
        {c: F.col(c).cast("double") for c in ["beds", "tot_charges", "hrrp_payment"]}
    )
    df = df.withColumn("form_version", F.lit(2010)).withColumn("file_year", F.lit(2012))
    return harmonize(df)


def _rows(panel):
    out = set()
    for r in panel.select("provider_number", "year", "source", "beds", "tot_charges", "hrrp_payment", "street").collect():
        t = r["tot_charges"]
        out.add((r[0], r[1], r[2], r[3], None if t is None else round(t, 6), r[5], r[6]))
    return out


def test_default_rules(harmonized):
    assert _rows(consolidate_periods(harmonized)) == DEFAULT


def test_skipping_rules(harmonized):
    got = _rows(consolidate_periods(harmonized, nulls="skip", residual="row"))
    want = set(DEFAULT)
    want.add(("010003", 2012, "weighted_average", 70.0, 182.0, 0.0, "C1"))
    want.discard(("010005", 2012, "total for year", None, None, 0.0, None))
    want.add(("010005", 2012, "total for year", 40.0, 500.0, 0.0, "E2"))
    want.add(("010008", 2012, "total for year", 40.0, 300.0, 0.0, "H1"))
    want.discard(("010009", None, "unique reports", 40.0, 100.0, None, "I"))
    assert got == want


def test_tier_labels_and_weights(harmonized):
    got = {r["report"]: (r["tier"], r["total"], r["weight"]) for r in assign_tiers(harmonized).collect()}
    assert got[1] == ("unique reports", None, 1.0)
    assert got[4] == ("discarded", 547, None)
    assert got[14][0] == got[15][0] == "dropped"
    assert got[10] == ("weighted_average", 370, 0.5)
    assert got[17][0] == "weighted_average" and abs(got[17][2] - 0.1) < 1e-12


def test_tier_weights_sum_to_one(harmonized):
    weighted = assign_tiers(harmonized).where(F.col("tier") == "weighted_average")
    for r in weighted.groupBy("provider_number").agg(F.sum("weight").alias("w")).collect():
        assert abs(r["w"] - 1.0) < 1e-12


def test_result_ignores_row_order_and_partitioning(harmonized):
    shuffled = harmonized.repartition(5, "report").orderBy(F.rand(7))
    assert _rows(consolidate_periods(shuffled)) == DEFAULT
