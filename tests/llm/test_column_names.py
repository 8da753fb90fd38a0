"""The corpus pipeline's filters on documents whose other columns bear the names that the filters work with."""

import os

import corpus_pipeline

ADDED = ["leaks", "quality_score", "n_lines", "N_Removed", "a.b"]


def test_columns_with_clashing_names_stay_as_they_are(spark, scratch):
    item = "which of these seven made up questions leaks into the corpus today"
    texts = [f"A plain sentence number {n} about rivers, boats and the weather of day {n * 7}." for n in range(20)] + [item, None, ""]
    rows = [(n, text, *(f"{name} {n}" for name in ADDED)) for n, text in enumerate(texts)]
    columns = ", ".join(["doc_id long", "text string", *(f"`{name}` string" for name in ADDED)])
    documents = spark.createDataFrame(rows, columns)
    labels = spark.createDataFrame([(n, n % 2, 0) for n in range(20)], "doc_id long, quality int, toxic int")
    labels.write.parquet(os.path.join(scratch, "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, documents, scratch)
        assert kept.columns == documents.columns, name
        found = {row[0]: tuple(row)[2:] for row in kept.collect()}
        assert found and all(found[n] == rows[n][2:] for n in found), name
        assert name != "no_benchmark_items" or set(range(len(rows))) - set(found) == {20}
