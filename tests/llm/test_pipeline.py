import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, data_root):
    folder = str(data_root / "odd")
    docs, seen = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, folder)
        rows = kept.collect()
        if name != "token_files":
            assert kept.columns == docs.columns
            kept = spark.createDataFrame(rows, docs.schema)
        seen.append(len(rows))
        docs = kept
    total = 1000
    assert total * 0.5 < seen[0] < total and 0 < seen[2] < seen[1] < seen[0]
    assert seen[4] == seen[3]


def test_empty_tables(spark, data_root, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(str(data_root / "odd" / f"{name}.parquet")).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
