"""Cleans a document table for training: a fixed order of stages, each stored before the next one starts.

A stage takes (session, documents, folder of tables) and returns documents; the
last one returns token counts and checksums of what remains.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depadopt.llm.bpe import encode_documents
from depadopt.llm.decontamination import find_benchmark_passages
from depadopt.llm.line_dedup import delete_repeated_runs
from depadopt.llm.near_dedup import near_duplicates
from depadopt.llm.tables import stored
from depadopt.llm.toxicity import TOXIC_FROM, fit_on_training_folds, score_toxicity
from depadopt.storage import table_path


#: Shorter benchmark items, such as a single name, occur in clean documents too and remove none.
LEAST_ITEM_WORDS = 5


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    scored = score_toxicity(docs, fit_on_training_folds(spark, tables_dir), "_toxicity")
    return scored.where(F.col("_toxicity") < TOXIC_FROM).drop("_toxicity")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those that consist of nothing else go."""
    cleaned = delete_repeated_runs(docs)
    return (cleaned.where((F.col("removed_lines") == 0) | (F.trim("text") != "")).drop("removed_lines")
            .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def is_row(docs: DataFrame, rows: DataFrame) -> Column:
    """Join condition: a document's id and text are those of ``rows`` (doc_id, text_hash). Ids may repeat or be NULL."""
    return (F.xxhash64(docs["text"]) == rows["text_hash"]) & docs["doc_id"].eqNullSafe(rows["doc_id"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and one row of those that repeat both id and text."""
    rows = stored(near_duplicates(docs).groupBy("doc_id", "text_hash").agg(
        F.first("kept").alias("kept"), F.count("*").alias("copies")).where("not kept or copies > 1"), "near-duplicate-rows")
    repeated = rows.where("kept")
    # Only rows that do repeat are shuffled with their texts.
    once = (docs.join(repeated, is_row(docs, repeated), "left_semi").withColumn("_hash", F.xxhash64("text"))
            .dropDuplicates(["doc_id", "_hash"]).drop("_hash"))
    return docs.join(rows, is_row(docs, rows), "left_anti").unionByName(once)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item of ``LEAST_ITEM_WORDS`` words or more."""
    items = spark.read.parquet(table_path(tables_dir, "benchmark")).where(
        F.regexp_count("text", F.lit(r"\S+")) >= LEAST_ITEM_WORDS)
    keyed = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc_id"), "text")
    leaks = find_benchmark_passages(keyed, items).select("doc_id.*").distinct()
    return docs.join(leaks, is_row(docs, leaks), "left_anti")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token counts and checksums of the remaining documents, for a public tokenizer."""
    encoded = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), keep_words=False)
    return encoded.select("doc_id", "lang", "source", "n_tokens", "ids_sha256", "decoded_sha256")


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop repeated lines", drop_repeated_lines),
    ("drop near duplicates", drop_near_duplicates),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("encode", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
