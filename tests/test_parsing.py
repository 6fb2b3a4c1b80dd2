import datetime as dt

from costpanel.functions.parsing import is_plain_number, parse_mdy_date, parse_number


def test_parse_number_accepts_plain_decimals_only(spark):
    cases = {
        "1250": 1250.0,
        " 1250 ": 1250.0,
        "-733.5": -733.5,
        "+4": 4.0,
        "007": 7.0,
        "1,250": None,
        "(300)": None,
        "$4000": None,
        "N/A": None,
        "1e": None,
        "1.2e+10": None,
        "12.5.3": None,
        ".5": None,
        "5.": None,
        "": None,
        "   ": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: (r["n"], r["ok"]) for r in df.select("s", parse_number("s").alias("n"), is_plain_number("s").alias("ok")).collect()}
    for text, want in cases.items():
        assert got[text][0] == want, text
        assert got[text][1] == (want is not None), text


def test_parse_mdy_date_is_lenient(spark):
    cases = {
        "07/01/2009": dt.date(2009, 7, 1),
        "7/1/2009": dt.date(2009, 7, 1),
        "2/29/2012": dt.date(2012, 2, 29),
        "2/29/2011": None,
        "02/30/2012": None,
        "13/01/2012": None,
        "00/00/0000": None,
        "2011-06-30": None,
        " 7/1/2009": None,
        "N/A": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["d"] for r in df.select("s", parse_mdy_date("s").alias("d")).collect()}
    assert got == cases
