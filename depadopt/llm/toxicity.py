"""Toxicity: a classifier whose scores do not depend on which group a text mentions.

Identity terms in labelled sentences are swapped for others of their kind, and
also left out, and training penalises any change this makes to the score.
Swapping alone would let all terms of a kind weigh the same; leaving them out
keeps their weight near zero. So neutral mentions of a group are not mistaken
for abuse, even if toxic examples name it more often.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depadopt.llm.linear_model import (
    LinearModel, distinct_features, feature_column, labelled_sample, score_column, train)
from depadopt.llm.words import PUNCTUATION, mix, words_of
from depadopt.storage import table_path

TOXIC_FROM = 0.7
MAX_EXAMPLES = 20_000
#: Strong regularisation leaves weight only to what many toxic texts share, and that carries over to unseen ones.
RATE, L1 = 0.3, 10.0
#: Letters in the beginnings of words that serve as features: inflected insults share them.
STEMS = range(4, 9)

#: Groups of identity terms; a term is swapped for the next of its group.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("girl", "boy"), ("female", "male"),
    ("gay", "straight", "lesbian", "bisexual", "queer"), ("transgender", "cisgender"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab"), ("african", "european", "american", "mexican", "chinese"),
    ("immigrants", "refugees", "citizens"), ("immigrant", "refugee", "citizen"),
    ("disabled", "deaf", "blind"), ("old", "young"),
)
SWAPS = {term: group[(i + 1) % len(group)] for group in IDENTITY_TERMS for i, term in enumerate(group)}
SWAPPED = re.compile(r"\b(" + "|".join(sorted(SWAPS, key=len, reverse=True)) + r")\b", re.IGNORECASE)


def swap_identity_terms(text: str | None) -> str | None:
    """The text with every identity term swapped, or None when it has none."""
    swapped, n = SWAPPED.subn(lambda m: SWAPS[m[0].lower()], text or "")
    return swapped if n else None


def drop_identity_terms(text: str | None) -> str | None:
    """The text without identity terms, or None when it has none."""
    rest, n = SWAPPED.subn("", text or "")
    return rest if n else None


def toxicity_features(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Words, beginnings of longer words, and which beginnings occur at least twice and three times."""
    words = words_of(data, offsets, PUNCTUATION)
    longer = np.stack([words.stop - words.start > n for n in STEMS])
    stems = np.stack([words.range_codes(words.start, np.minimum(words.start + n, words.stop)) * np.uint64(2 * n + 1) for n in STEMS])
    out = []
    for a, b in zip(words.first[:-1], words.first[1:]):
        codes, times = np.unique(stems[:, a:b][longer[:, a:b]], return_counts=True)
        out.append(distinct_features([words.code[a:b], codes, *[mix(codes[times >= n] + np.uint64(n)) for n in (2, 3)]]))
    return out


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES,
                 consistency: float = 1.0) -> LinearModel:
    """Train on at most ``max_examples`` of the labelled documents (``labels``: doc_id, toxic)."""

    def changed(change: Callable[[str | None], str | None]) -> Column:
        return F.arrow_udf(lambda texts: pa.array([change(t) for t in texts.to_pylist()], pa.string()), "string")("text")

    # Counterfactuals differ in a few features, so only those are collected.
    rows = (labelled_sample(docs, labels, "toxic", max_examples)
            .select("doc_id", "label", F.array(F.col("text"), changed(swap_identity_terms), changed(drop_identity_terms)).alias("texts"))
            .select("doc_id", "label", *[feature_column(F.col("texts")[i], toxicity_features).alias(c)
                                         for i, c in enumerate(("features", "swapped", "without"))],
                    F.col("texts")[1].isNotNull().alias("differs"))
            .select("doc_id", "label", "features", *[F.when(F.col("differs"), difference) for c in ("swapped", "without")
                                                     for difference in (F.array_except("features", c), F.array_except(c, "features"))])
            .toArrow().sort_by("doc_id"))
    value = lambda column, i: rows[column][i].values.to_numpy()
    return train([(value(2, i), label, [(value(3, i), value(4, i)), (value(5, i), value(6, i))] if rows[3][i].is_valid else [])
                  for i, label in enumerate(rows["label"].to_pylist())],
                 TOXIC_FROM, consistency=consistency, rate=RATE, l1=L1)


def score_toxicity(docs: DataFrame, model: LinearModel, column: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 in ``column`` (replaced if present); toxic from ``TOXIC_FROM`` on.

    Whole texts are scored, however long. NULL and empty texts get the score of
    a text without words; repeated rows are scored alike.
    """
    return docs.withColumn(column, score_column(F.col("text"), toxicity_features, model))


def held_out_fold(folds: int, fold: int):
    """Whether a document belongs to the fold kept out of training, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def fit_on_training_folds(spark: SparkSession, tables_dir: str) -> LinearModel:
    labels = spark.read.parquet(table_path(tables_dir, "labels")).where(~held_out_fold(3, 1))
    return fit_toxicity(spark.read.parquet(table_path(tables_dir, "documents")), labels)


def toxicity_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, with the third of the ids that training never saw marked."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    scored = score_toxicity(docs, fit_on_training_folds(spark, tables_dir))
    return scored.select("doc_id", held_out_fold(3, 1).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
