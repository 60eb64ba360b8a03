"""Text quality: logistic regression on hashed word n-grams, trained by follow-the-regularised-leader."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depadopt.llm.linear_model import (
    LinearModel, distinct_features, feature_column, labelled_sample, score_column, train)
from depadopt.llm.toxicity import held_out_fold
from depadopt.llm.words import PUNCTUATION, mix, words_of
from depadopt.storage import table_path

GOOD_FROM = 0.3
MAX_EXAMPLES = 20_000

#: Separators that leave only runs of punctuation: letters, digits, white space and control bytes.
ALL_BUT_PUNCTUATION = ~PUNCTUATION | (np.arange(256) <= 32)
#: Code of the bigram of a word with itself, whatever the word.
REPEATED = np.uint64(0x5BF0363500000001)


def quality_features(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Words, pairs of neighbouring words, and runs of punctuation.

    A word followed by itself counts as the same pair for every word, as such
    repetition says more about a text than the word does.
    """
    words, marks = words_of(data, offsets, PUNCTUATION), words_of(data, offsets, ALL_BUT_PUNCTUATION)
    left, right = words.code[:-1], words.code[1:]
    pairs = mix(left * np.uint64(3) + right * np.uint64(7))
    pairs[left == right] = REPEATED
    return [distinct_features([words.code[a:b], pairs[a:max(a, b - 1)], marks.code[c:d]])
            for a, b, c, d in zip(words.first[:-1], words.first[1:], marks.first[:-1], marks.first[1:])]


def fit_quality(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> LinearModel:
    """Train on at most ``max_examples`` of the labelled documents (``labels``: doc_id, quality)."""
    rows = (labelled_sample(docs, labels, "quality", max_examples)
            .select("doc_id", "label", feature_column(F.col("text"), quality_features).alias("features"))
            .toArrow().sort_by("doc_id"))
    features = rows["features"]
    return train([(features[i].values.to_numpy(), label, []) for i, label in enumerate(rows["label"].to_pylist())],
                 GOOD_FROM)


def score_quality(docs: DataFrame, model: LinearModel, column: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 in ``column`` (replaced if present); good from ``GOOD_FROM`` on.

    Whole texts are scored as sparse dot products. NULL and empty texts get the
    score of a text without words; repeated rows are scored alike.
    """
    return docs.withColumn(column, score_column(F.col("text"), quality_features, model))


def quality_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, with the fifth of the ids that training never saw marked."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(tables_dir, "labels")).where(~held_out_fold(5, 0))
    scored = score_quality(docs, fit_quality(docs, labels))
    return scored.select("doc_id", held_out_fold(5, 0).alias("held_out"), "score",
                         (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
