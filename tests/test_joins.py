from pyspark.sql import functions as F

from costpanel.functions.joins import join_group_rows


def _rows(spark):
    # One hot group (year 2012) holding most rows, a NULL year, and a year without group stats.
    data = [(2012, float(i)) for i in range(50)] + [(2013, 1.0), (2013, 2.0), (None, 3.0), (2015, 4.0)]
    return spark.createDataFrame(data, "year int, v double")


def _groups(spark):
    return spark.createDataFrame([(2012, 10.0), (2013, 20.0), (None, 99.0), (2014, 30.0)], "year int, cut double")


def _sorted(df):
    return sorted(tuple(r) for r in df.select("year", "v", "cut").collect())


def test_group_join_equals_plain_join(spark):
    rows, groups = _rows(spark), _groups(spark)
    small = join_group_rows(rows, groups, ["year"])
    plain = rows.join(groups, ["year"], "inner")
    assert _sorted(small) == _sorted(plain)
    # NULL keys never match; a key without stats drops its rows in an inner join.
    assert {r[0] for r in _sorted(small)} == {2012, 2013}
    assert len(_sorted(small)) == 52


def test_broadcast_path_plans_a_broadcast_join(spark):
    joined = join_group_rows(_rows(spark), _groups(spark), ["year"])
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_left_join_keeps_rows_without_stats(spark):
    joined = join_group_rows(_rows(spark), _groups(spark), ["year"], how="left")
    assert joined.count() == 54
    assert joined.where(F.col("cut").isNull()).count() == 2


def _cells(spark):
    # Made-up cells: report 3 has no index row, one cell has no report number.
    return spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")], "report int, cell string")


def _index(spark):
    # Repeated and NULL keys in the index.
    return spark.createDataFrame([(1,), (1,), (2,), (None,)], "report int")


def test_key_filter(spark):
    from costpanel.functions.joins import filter_by_keys

    cells, index = _cells(spark), _index(spark)
    for how, want in (("left_semi", {"a", "b", "c"}), ("left_anti", {"d", "e"})):
        small = filter_by_keys(cells, index, ["report"], how)
        assert {r["cell"] for r in small.collect()} == want
