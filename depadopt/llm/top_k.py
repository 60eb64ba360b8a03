"""Exact top-k search by inner product: term-at-a-time accumulation over all vectors.

A vector's non-zero components are its weighted terms. Each task turns its
candidates into one posting list per term; every query scatters its weighted
postings into a dense array of scores, from which the best are selected. The
short lists of all tasks are merged per query.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depadopt.storage import table_path

SCALE = 1024
QUERY_BLOCK = 4096


def integer_vectors(ids: pa.Array, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids and rows of floor(1024 * component) of the usable vectors.

    Vectors that are NULL or hold NULL or non-finite components, and rows
    without an id, are left out. Shorter vectors count as padded with zeros.
    """
    if not len(ids):
        return np.empty(0, np.int64), np.empty((0, 0), np.int64)
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    flat = pc.cast(pc.list_flatten(vectors), pa.float64()).to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(ids)), lengths)
    usable = pc.and_(pc.is_valid(vectors), pc.is_valid(ids)).to_numpy(zero_copy_only=False).copy()
    usable[rows[~np.isfinite(flat)]] = False
    out = np.zeros((len(ids), int(lengths.max())), dtype=np.int64)
    columns = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    keep = usable[rows]
    out[rows[keep], columns[keep]] = np.floor(flat[keep] * SCALE).astype(np.int64)
    return pc.fill_null(ids, 0).to_numpy(zero_copy_only=False)[usable], out[usable]


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to smaller ids."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        at = np.flatnonzero(scores >= least)
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def search_block(query_ids: np.ndarray, queries: np.ndarray, k: int):
    """A function for mapInArrow that gives each batch's k best candidates of every query."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, values = integer_vectors(batch.column(0), batch.column(1))
            if not len(ids):
                continue
            postings = []
            for term in range(min(values.shape[1], queries.shape[1])):
                rows = np.flatnonzero(values[:, term])
                postings.append((slice(None) if len(rows) == len(ids) else rows, values[rows, term]))
            found = []
            for query_id, query in zip(query_ids.tolist(), queries):
                scores = np.zeros(len(ids), dtype=np.int64)
                for term in np.flatnonzero(query[:len(postings)]):
                    rows, weights = postings[term]
                    scores[rows] += weights * query[term]
                others = np.flatnonzero(ids != query_id)
                best = others[best_of(scores[others], ids[others], k)]
                found.append((np.full(len(best), query_id), ids[best], scores[best]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)],
                                             names=["query_id", "vec_id", "score"])

    return search


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best other rows of ``vectors`` for each row where ``is_query`` holds.

    Scores are exact integer inner products over all rows (vec_id, embedding)
    and must fit a long. Queries are taken in blocks of about ``QUERY_BLOCK``,
    the only data every task receives, and each block is held against all
    rows. An id that occurs as a query more than once is searched once.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding")
    queries = vectors.where(is_query)
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    found = []
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        ids, values = integer_vectors(*(pa.concat_arrays(c.chunks) if c.num_chunks else pa.array([], c.type) for c in rows.columns))
        ids, first = np.unique(ids, return_index=True)
        if len(ids):
            found.append(vectors.mapInArrow(search_block(ids, values[first], k), "query_id long, vec_id long, score long"))
    if not found:
        return vectors.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id",
                              F.col("vec_id").alias("score")).where(F.lit(False))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches, among all embeddings, of every hundredth id."""
    return top_k(spark.read.parquet(table_path(tables_dir, "embeddings")), F.col("vec_id") % 100 == 0)
