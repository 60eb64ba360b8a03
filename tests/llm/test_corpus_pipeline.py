"""Stages of the corpus pipeline on small tables made up here, with ids that repeat."""

import random

import corpus_pipeline

random.seed(6)


def prose(n):
    return " ".join("".join(random.choices("abcdefgh", k=5)) for _ in range(n))


def test_stages_decide_by_row_where_ids_repeat(spark, tmp_path):
    text, clean, reload, leak = (prose(80) for _ in range(4))
    rows = [(1, text), (2, text + " end"), (2, clean), (3, reload), (3, reload), (None, text), (4, leak), (4, "clean"), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    left = [(1, text), (2, clean), (3, reload), (4, leak), (4, "clean"), (5, None)]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(left, key=str)
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted((r for r in rows if r != (4, leak)), key=str)
