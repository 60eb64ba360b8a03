"""Quality rules: fixed limits on text statistics, and an isolation forest for what no limit names.

Random splits on the statistics isolate unusual documents after few steps. The
forest counts all documents labelled good, so that it knows what is usual, and
splits the whole range that all labelled documents span, so that a common kind
of junk is isolated as fast as a rare one. The labels of both kinds then set the
anomaly score from which a document is rejected. Spark counts the labelled
documents in the cells of the forest and at each score; only these counts, whose
number does not depend on the documents, reach the driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depadopt.llm.tables import stored
from depadopt.storage import table_path

TREES, TREE_ROWS = 200, 256
#: Largest share of the good examples that the forest may reject.
LOSS = 0.002
#: Steps from 0 to 1 at which the limit of the anomaly can lie.
STEPS = 1 << 16
WINDOW = 8
MIN_WORDS, REPEATED_PERCENT = 20, 30

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks"]
STATISTICS = "struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ">"
BLANK = re.compile(rb"[\x20\x09-\x0d]")
PIECE = 1 << 20
_BYTES = np.arange(256)
SYMBOLS = np.isin(_BYTES, list(b"#*$%&|<>"))
CAPITALS = (_BYTES >= 65) & (_BYTES <= 90)
MARKS = np.isin(_BYTES, list(b"!\"'(),-./:;?@[\\]^_`{}~+="))
#: Bytes that begin a character other than white space.
VISIBLE = ~np.isin(_BYTES, [32, *range(9, 14)]) & ((_BYTES < 128) | (_BYTES >= 192))


def word_codes(text: bytes) -> np.ndarray:
    """A 64-bit code per word, equal for equal words of one process. Long texts are split piece by piece."""
    codes, at = [np.empty(0, np.int64)], 0
    while at < len(text):
        blank = BLANK.search(text, at + PIECE)
        end = blank.start() if blank else len(text)
        codes.append(np.fromiter(map(hash, text[at:end].split()), np.int64))
        at = end
    return np.concatenate(codes).view(np.uint64)


def repeated_words(codes: np.ndarray) -> int:
    """Words that lie in a run of ``WINDOW`` words which the text has at least twice."""
    n = len(codes) - WINDOW + 1
    if n < 2:
        return 0
    runs = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + (codes[i:i + n] ^ (codes[i:i + n] >> np.uint64(29)))
    _, kind, times = np.unique(runs, return_inverse=True, return_counts=True)
    edges = np.zeros(len(codes) + 1, np.int64)
    starts = np.flatnonzero(times[kind] > 1)
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return int((np.cumsum(edges) > 0).sum())


def statistics(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of a whole text; all 0 for NULL."""
    data = (text or "").encode()
    codes = word_codes(data)
    lines = [line for line in data.split(b"\n") if line.strip()]
    bytes_ = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    return (len(codes), int(bytes_[VISIBLE].sum()), int(bytes_[SYMBOLS].sum()), len(lines) - len(set(lines)), repeated_words(codes),
            int(bytes_[CAPITALS].sum()), int(bytes_[MARKS].sum()))


def text_statistics(text: Column) -> Column:
    """Struct of the ``COUNTS`` of every text."""

    @F.arrow_udf(STATISTICS)
    def counted(texts: pa.Array) -> pa.Array:
        rows = np.array([statistics(t.as_py()) for t in texts], np.int64).reshape(-1, len(COUNTS))
        return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], COUNTS)

    return counted(text)


def rule_values(counts: np.ndarray) -> np.ndarray:
    """What the forest splits on: logarithms of statistics per word or character."""
    words, chars, symbols, lines, _, capitals, marks = counts.astype(np.float64).T
    words, chars = np.maximum(words, 1), np.maximum(chars, 1)
    return np.column_stack([np.log1p(chars / words), *np.log1p(
        10 * np.array([symbols / words, lines / words, capitals / chars, marks / words]))])


def usual_depth(rows: np.ndarray | float) -> np.ndarray:
    """Mean number of random splits that isolate one of ``rows`` rows."""
    n = np.maximum(np.asarray(rows, np.float64), 2)
    return np.where(np.asarray(rows) > 1, 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n, 0.0)


@dataclass(frozen=True)
class IsolationForest:
    """Trees as arrays over (tree, node); the children of node i are 2i + 1 and 2i + 2."""

    feature: np.ndarray  # -1 at leaves
    split: np.ndarray
    depth: np.ndarray

    def scores(self, values: np.ndarray) -> np.ndarray:
        """Anomaly from 0 to 1 per row: 0.5 for rows isolated after the usual number of splits, higher after fewer."""
        if len(values) > 1000:
            return np.concatenate([self.scores(values[i:i + 1000]) for i in range(0, len(values), 1000)])
        trees, row = np.arange(len(self.feature)), np.arange(len(values))[:, None]
        node = np.zeros((len(values), len(trees)), np.int64)
        while True:
            feature = self.feature[trees, node]
            inner = feature >= 0
            if not inner.any():
                return 2.0 ** (-self.depth[trees, node].mean(axis=1) / usual_depth(TREE_ROWS))
            right = values[row, feature] >= self.split[trees, node]
            node = np.where(inner, 2 * node + 1 + right, node)


def random_splits(low: np.ndarray, high: np.ndarray, trees: int = TREES, rows: int = TREE_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Feature and place of every split of whole trees that part the space from ``low`` to ``high`` at random."""
    random = np.random.Generator(np.random.PCG64(11))
    inner = 2 ** int(np.ceil(np.log2(rows))) - 1
    feature, split = random.integers(len(low), size=(trees, inner)), np.zeros((trees, inner))
    lows, highs = (np.broadcast_to(side, (trees, 2 * inner + 1, len(low))).copy() for side in (low, high))
    tree = np.arange(trees)
    for node in range(inner):
        f = feature[:, node]
        at = split[:, node] = random.uniform(lows[tree, node, f], highs[tree, node, f])
        for child in (2 * node + 1, 2 * node + 2):
            lows[:, child], highs[:, child] = lows[:, node], highs[:, node]
        highs[tree, 2 * node + 1, f] = lows[tree, 2 * node + 2, f] = at
    return feature, split


def count_cells(values: np.ndarray, feature: np.ndarray, split: np.ndarray) -> np.ndarray:
    """How many rows end in each of the last cells of every tree."""
    trees, inner = feature.shape
    counts = np.zeros(trees * (inner + 1), np.int64)
    for at in range(0, len(values), 1000):
        part = values[at:at + 1000]
        row, tree, node = np.arange(len(part))[:, None], np.arange(trees), np.zeros((len(part), trees), np.int64)
        while node[0, 0] < inner:
            node = 2 * node + 1 + (part[row, feature[tree, node]] >= split[tree, node])
        counts += np.bincount((tree * (inner + 1) + node - inner).ravel(), minlength=len(counts))
    return counts.reshape(trees, inner + 1)


def forest_of(feature: np.ndarray, split: np.ndarray, cells: np.ndarray, rows: int = TREE_ROWS) -> IsolationForest:
    """Trees whose depths are the mean over all ways to draw ``rows`` of the counted rows and split until they are apart.

    A split is needed if at least two of the drawn rows share its cell; their
    number follows a Poisson distribution.
    """
    trees, inner = feature.shape
    counts = np.concatenate([np.zeros((trees, inner)), cells], axis=1)
    for node in reversed(range(inner)):
        counts[:, node] = counts[:, 2 * node + 1] + counts[:, 2 * node + 2]
    counts *= min(1.0, rows / max(1, counts[0, 0]))
    depth, needed = np.zeros(counts.shape), 1 - np.exp(-counts) * (1 + counts)
    for node in range(inner):
        depth[:, 2 * node + 1] = depth[:, 2 * node + 2] = depth[:, node] + needed[:, node]
    last = lambda splits, value: np.concatenate([splits, np.full((trees, inner + 1), value, splits.dtype)], axis=1)
    return IsolationForest(last(feature, -1), last(split, 0), depth + usual_depth(counts))


def grow_forest(usual: np.ndarray, low: np.ndarray, high: np.ndarray, trees: int = TREES, rows: int = TREE_ROWS) -> IsolationForest:
    """The forest of ``usual`` rows that are at hand."""
    splits = random_splits(low, high, trees, rows)
    return forest_of(*splits, count_cells(usual, *splits), rows)


@dataclass(frozen=True)
class QualityRules:
    forest: IsolationForest
    #: Anomaly above which a document is rejected.
    limit: float


def calibrate(steps: np.ndarray, good: np.ndarray, bad: np.ndarray, loss: float = LOSS) -> float:
    """The limit that rejects the most bad examples less good ones, among those that reject at most ``loss`` of the good.

    ``good`` and ``bad`` count the examples at each of the ascending ``steps``;
    an example at step k scores at most k / ``STEPS``, and more than the step before.
    """
    lost, caught = (n.sum() - np.cumsum(n)[:-1] for n in (good, bad))
    gain = np.where(lost <= loss * good.sum(), caught - lost, 0)
    if not (gain > 0).any():
        return np.inf
    best = int(gain.argmax())
    return float((steps[best] + steps[best + 1] - 1) / 2 / STEPS)


def fit_rules(docs: DataFrame, labels: DataFrame) -> QualityRules:
    """Grow and calibrate the forest on all labelled documents (``labels``: doc_id, quality) that pass the fixed limits.

    Without any that are good, the forest rejects nothing.
    """

    @F.arrow_udf("array<double>")
    def valued(*counts: pa.Array) -> pa.Array:
        return pa.array(list(rule_values(np.column_stack([c.to_numpy(zero_copy_only=False) for c in counts]))), pa.list_(pa.float64()))

    marked = labels.where(F.col("quality").isNotNull()).select("doc_id", (F.col("quality").cast("int") == 1).alias("good"))
    rows = stored(docs.select("doc_id", text_statistics(F.col("text")).alias("s")).join(marked, "doc_id").select("good", "s.*")
                  .where(~fails_limits()).select("good", valued(*COUNTS).alias("v")), "labelled")
    sides = [side(F.col("v")[i]) for side in (F.min, F.max) for i in range(5)]
    n_good, *ends = rows.agg(F.count_if("good"), *sides).first()
    if not n_good:
        return QualityRules(grow_forest(np.zeros((0, 5)), np.zeros(5), np.zeros(5)), np.inf)
    splits = random_splits(np.array(ends[:5]), np.array(ends[5:]))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = sum(count_cells(matrix(b.column("v")), *splits).ravel() for b in batches)
        found = np.flatnonzero(cells)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.atleast_1d(cells)[found])], ["cell", "n"])

    cells = np.zeros((len(splits[0]), splits[0].shape[1] + 1), np.int64)
    sums = rows.where("good").select("v").mapInArrow(counted, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    cells.ravel()[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    forest = forest_of(*splits, cells)

    @F.arrow_udf("int")
    def step(values: pa.Array) -> pa.Array:
        return pa.array(np.ceil(forest.scores(matrix(values)) * STEPS).astype(np.int32))

    scored = (rows.select("good", step("v").alias("step")).groupBy("step")
              .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")).toPandas().sort_values("step"))
    return QualityRules(forest, calibrate(*(scored[c].to_numpy(np.int64) for c in ("step", "good", "bad"))))


def matrix(values: pa.Array) -> np.ndarray:
    """The ``rule_values`` of a column of arrays."""
    return values.flatten().to_numpy(zero_copy_only=False).reshape(-1, 5)


def fails_limits() -> Column:
    """Whether a document has too few words or too many repeated ones."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))


def apply_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """``docs`` with the ``COUNTS`` of their whole texts, ``base_failed``, ``anomaly`` (0 to 1) and ``kept``.

    NULL and empty texts have no words and fail; repeated rows are judged
    alike. Columns of these names are replaced.
    """

    @F.arrow_udf("double")
    def anomaly(*counts: pa.Array) -> pa.Array:
        values = rule_values(np.column_stack([c.to_numpy(zero_copy_only=False) for c in counts]))
        return pa.array(rules.forest.scores(values))

    new = [*COUNTS, "base_failed", "anomaly", "kept"]
    rest = [c for c in docs.columns if c not in new]
    counted = docs.select(F.struct(*rest).alias("row"), text_statistics(F.col("text")).alias("counts")).select("row.*", "counts.*")
    return (counted.withColumns({"base_failed": fails_limits(), "anomaly": anomaly(*COUNTS)})
            .withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") <= rules.limit)))


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document, and whether it passes the limits and the forest."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    rules = fit_rules(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    return apply_rules(docs, rules).drop("text")
