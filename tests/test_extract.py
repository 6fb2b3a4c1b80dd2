"""Extraction of mapped cells into wide rows, and the raw CSV readers."""

from pyspark.sql import functions as F

from costpanel.operators.extract import extract_fields, mapped_cells, mapped_variables
from costpanel.sources.raw_files import read_raw_cells, read_raw_report_index
from costpanel.sources.tables import CELL_SCHEMA, FIELD_MAP_SCHEMA, REPORT_INDEX_SCHEMA, read_table


def _index(spark, reports, form_version=2010, file_year=2012):
    names = [f.name for f in REPORT_INDEX_SCHEMA.fields]
    rows = []
    for r in reports:
        row = {n: None for n in names}
        row.update(rpt_rec_num=r, prvdr_num=f"{r:06d}", fy_bgn_dt="01/01/2012", fy_end_dt="12/31/2012", form_version=form_version, file_year=file_year)
        rows.append(tuple(row[n] for n in names))
    return spark.createDataFrame(rows, REPORT_INDEX_SCHEMA)


def _cells(spark, rows, form_version=2010, file_year=2012):
    return spark.createDataFrame([(*r, form_version, file_year) for r in rows], CELL_SCHEMA)


def _map(spark):
    return spark.createDataFrame(
        [
            ("beds", "numeric", 2010, "S300001", "01400", "00200"),
            ("tot_charges", "numeric", 2010, "G300000", "00100", "00100"),
            ("street", "alpha", 2010, "S200001", "00100", "00100"),
        ],
        FIELD_MAP_SCHEMA,
    )


def test_cells_become_columns_with_fanout(spark):
    index = _index(spark, [1, 2, 3, 3])  # report 3 is indexed twice (an exact copy)
    numeric = _cells(
        spark,
        [
            (1, "S300001", "01400", "00200", "120"),
            (1, "G300000", "00100", "00100", "1000"),
            (1, "G300000", "00100", "0100", "999"),  # the other form's column width never matches
            (3, "S300001", "01400", "00200", "50"),
            (3, "S300001", "01400", "00200", "55"),
            (3, "S300001", "01400", "00200", "55"),  # exact repeat counts once
            (9, "S300001", "01400", "00200", "70"),  # report not in the index
        ],
    )
    text = _cells(spark, [(1, "S200001", "00100", "00100", " 1 Main St ")])
    wide = extract_fields(index, numeric, text, _map(spark), 2010)
    assert wide.columns[:10] == [
        "report", "provider_number", "npi", "status", "fy_start", "fy_end", "date_processed", "date_created", "file_year", "form_version",
    ]
    got = sorted((r["report"], r["beds"], r["tot_charges"], r["street"]) for r in wide.collect())
    assert got == [(1, 120.0, 1000.0, " 1 Main St "), (2, None, None, None), (3, 50.0, None, None), (3, 55.0, None, None)]


def test_fanout_is_a_product_over_variables(spark):
    index = _index(spark, [5])
    numeric = _cells(
        spark,
        [
            (5, "S300001", "01400", "00200", "10"),
            (5, "S300001", "01400", "00200", "11"),
            (5, "G300000", "00100", "00100", "1,000"),  # not a plain number: NULL, still a distinct cell
            (5, "G300000", "00100", "00100", "7"),
        ],
    )
    text = _cells(spark, [])
    wide = extract_fields(index, numeric, text, _map(spark), 2010)
    got = sorted(((r["beds"], r["tot_charges"]) for r in wide.collect()), key=str)
    assert sorted(got, key=str) == sorted([(10.0, None), (10.0, 7.0), (11.0, None), (11.0, 7.0)], key=str)


def test_extract_equals_chain_of_left_joins(spark, data_root):
    base = str(data_root / "sf0.001")
    ri, cn, ct, fm = (read_table(spark, base, n) for n in ["report_index", "cell_numbers", "cell_texts", "field_map"])
    variables = mapped_variables(fm, 1996)
    wide = extract_fields(ri, cn, ct, fm, 1996, variables=variables)
    # One left join per variable, as a straightforward (slow) formulation.
    chain = ri.where(F.col("form_version") == 1996).select("rpt_rec_num", "prvdr_num").distinct()
    for mv in variables:
        spec = fm.where((F.col("form_version") == 1996) & (F.col("variable") == mv.variable)).first()
        src = cn if mv.kind == "numeric" else ct
        cells = src.where(
            (F.col("form_version") == 1996) & (F.col("wksht_cd") == spec["wksht_cd"]) & (F.col("line_num") == spec["line_num"]) & (F.col("clmn_num") == spec["clmn_num"])
        ).distinct()
        from costpanel.functions.parsing import parse_number

        value = parse_number("itm_val_num") if mv.kind == "numeric" else F.col("itm_val_num")
        chain = chain.join(cells.select("rpt_rec_num", value.alias(mv.variable)), "rpt_rec_num", "left")
    cols = ["report", "provider_number"] + [mv.variable for mv in variables]
    left = sorted(map(tuple, wide.select(*cols).collect()), key=str)
    right = sorted(map(tuple, chain.withColumnRenamed("rpt_rec_num", "report").withColumnRenamed("prvdr_num", "provider_number").select(*cols).collect()), key=str)
    assert left == right


def test_raw_csv_round_trip(spark, tmp_path):
    # Yearly folders of headerless files, as published.
    index_rows = [
        "10001,2,010001,,4,01/01/2012,12/31/2012,05/01/2013,N,N,5,01234,4,04/01/2013,,,,04/15/2013",
        "10002,2,010002,1234567890,1,07/01/2011,06/30/2012,NA,Y,N,5,01234,4,,,,,",
    ]
    cell_rows = ["10001,S300001,01400,00200,120", "10001,G300000,00100,00100, 1000 ", "10002,S300001,01400,00200,"]
    folder = tmp_path / "HospitalFY2012"
    folder.mkdir()
    (folder / "hosp10_2012_RPT.CSV").write_text("\n".join(index_rows) + "\n")
    (folder / "hosp10_2012_NMRC.CSV").write_text("\n".join(cell_rows) + "\n")
    index = read_raw_report_index(spark, [str(folder / "hosp10_2012_RPT.CSV")], 2010)
    cells = read_raw_cells(spark, [str(folder / "hosp10_2012_NMRC.CSV")], 2010)
    assert [(f.name, f.dataType) for f in index.schema] == [(f.name, f.dataType) for f in REPORT_INDEX_SCHEMA]
    assert [(f.name, f.dataType) for f in cells.schema] == [(f.name, f.dataType) for f in CELL_SCHEMA]
    got = {r["rpt_rec_num"]: r for r in index.collect()}
    assert got[10001]["prvdr_num"] == "010001" and got[10001]["fi_num"] == "01234"
    assert got[10001]["npi"] is None and got[10002]["proc_dt"] is None
    assert {r["file_year"] for r in index.collect()} == {2012}
    values = sorted((r["rpt_rec_num"], r["line_num"], r["itm_val_num"]) for r in cells.collect())
    assert values == [(10001, "00100", " 1000 "), (10001, "01400", "120"), (10002, "01400", None)]


def test_scan_filter_keeps_every_mapped_cell(spark, data_root):
    """The worksheet/line scan filter only skips data: the match equals a plain join of all cells."""
    folder = str(data_root / "odd")
    numeric, text, fm = (read_table(spark, folder, n) for n in ("cell_numbers", "cell_texts", "field_map"))
    got = sorted((tuple(r) for r in mapped_cells(numeric, text, fm).select("rpt_rec_num", "variable", "itm_val_num").collect()), key=repr)
    cells = numeric.withColumn("kind", F.lit("numeric")).unionByName(text.withColumn("kind", F.lit("alpha")))
    plain = cells.join(fm, ["form_version", "wksht_cd", "line_num", "clmn_num", "kind"], "inner")
    want = sorted((tuple(r) for r in plain.select("rpt_rec_num", "variable", "itm_val_num").collect()), key=repr)
    assert got == want
    assert len(got) > 0
