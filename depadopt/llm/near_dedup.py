"""Near duplicates by MinHash: banded candidates, sequential Bayesian pruning, exact verification.

1. Every text becomes the set of its distinct runs of five words. Texts with
   equal sets form a class, a node from here on, represented by its first document.
2. Classes whose signatures agree in a whole band share a bucket. Every class is
   compared with one hub only: of the classes that head its buckets, the one that
   shares bands with the most others. Where the verified links leave several components
   in a bucket, an exact filter on the rarest shingles finds the pairs across
   components that can still be similar, so no link is lost and no group is
   paired with itself.
3. A candidate's signatures are compared batch by batch. After each batch the
   pair is dropped if the chance that its similarity reaches the threshold,
   given the agreements so far, is below the chosen miss probability.
4. The remaining pairs are decided on the full sets.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depadopt.llm.components import connected_components
from depadopt.llm.tables import stored
from depadopt.llm.words import mix, shingle_codes, text_blocks, words_of
from depadopt.storage import table_path

SHINGLE_WORDS = 5
BANDS, ROWS = 20, 5
BATCH = 20
MISS = 1e-6
BROADCAST_IDS = 2_000_000

_SEEDS = np.random.Generator(np.random.PCG64(99)).integers(1, 1 << 63, (2, BANDS * ROWS), dtype=np.uint64)
_SEEDS[0] |= np.uint64(1)

SKETCH = "struct<n_shingles:bigint,first:bigint,second:bigint,bands:array<bigint>,signature:array<int>>"


def minhash(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of every hash function over a set of shingle codes."""
    least = np.full(BANDS * ROWS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 2048):
        hashed = shingles[at:at + 2048, None] * _SEEDS[0] + _SEEDS[1]
        np.minimum(least, hashed.min(axis=0), out=least)
    return least


def _list_array(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    rows = rows.reshape(len(rows), -1)
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(rows.ravel(), kind))


def sketch(texts: pa.Array) -> pa.Array:
    """Set size, a 128-bit fingerprint of the set, band keys and signature of every text."""
    sizes, prints, least = [], [], []
    for _, _, data, offsets in text_blocks(texts):
        for s in shingle_codes(words_of(data, offsets), SHINGLE_WORDS):
            sizes.append(len(s))
            prints.append((s.sum(dtype=np.uint64), mix(s ^ np.uint64(0x5555)).sum(dtype=np.uint64)))
            least.append(minhash(s))
    prints = np.array(prints, dtype=np.uint64).reshape(-1, 2).view(np.int64)
    least = np.array(least, dtype=np.uint64).reshape(-1, BANDS, ROWS)
    bands = np.zeros(least.shape[:2], dtype=np.uint64)
    for row in range(ROWS):
        bands = mix(bands * np.uint64(31) + least[:, :, row])
    signature = (mix(least) >> np.uint64(32)).astype(np.uint32).view(np.int32)
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), pa.array(prints[:, 0]), pa.array(prints[:, 1]),
         _list_array(bands.view(np.int64), pa.int64()), _list_array(signature, pa.int32())],
        ["n_shingles", "first", "second", "bands", "signature"])


def shingle_set(texts: pa.Array) -> pa.Array:
    """The full set of shingle codes of every text."""
    sets = [s for _, _, data, offsets in text_blocks(texts) for s in shingle_codes(words_of(data, offsets), SHINGLE_WORDS)]
    ends = np.concatenate(([0], np.cumsum([len(s) for s in sets], dtype=np.int64))).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate([*sets, np.empty(0, np.uint64)]).view(np.int64)))


def least_agreements(percent: int, miss: float = MISS) -> list[int]:
    """Per number of compared hashes, the fewest agreements that keep a pair.

    With a uniform prior the similarity after m agreements in n comparisons
    follows a Beta(m + 1, n - m + 1) distribution; its upper tail at the
    threshold is a binomial sum.
    """
    t = percent / 100
    out = []
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        tail = 0.0
        for m in range(n + 1):
            tail += comb(n + 1, m) * t ** m * (1 - t) ** (n + 1 - m)
            if tail >= miss:  # chance that the similarity is at least t
                out.append(m)
                break
    return out


def promising(percent: int):
    """Sequential test of signature pairs: False once a batch makes the threshold implausible."""
    least = least_agreements(percent)

    def test(left: pa.Array, right: pa.Array) -> pa.Array:
        a, b = (x.flatten().to_numpy().reshape(len(left), -1) for x in (left, right))
        alive, agreed = np.arange(len(a)), np.zeros(len(a), dtype=np.int64)
        for i, floor in enumerate(least):
            part = slice(i * BATCH, (i + 1) * BATCH)
            agreed[alive] += (a[alive, part] == b[alive, part]).sum(axis=1)
            alive = alive[agreed[alive] >= floor]
        out = np.zeros(len(a), dtype=bool)
        out[alive] = True
        return pa.array(out)

    return F.arrow_udf(test, "boolean")


def sets_of(docs: DataFrame, classes: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, s): the shingle sets of some classes, computed again from the texts that represent them.

    Up to ``BROADCAST_IDS`` nodes are broadcast, so that texts are filtered where
    they are read; more are joined by a shuffle.
    """
    wanted = stored(classes.join(nodes.distinct(), "node").select("node", F.col("doc_id").alias("_id"), "text_hash"), "nodes")
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    texts = docs.withColumn("_hash", F.xxhash64("text"))
    return stored(texts.join(wanted, (F.col("_hash") == F.col("text_hash")) & F.col("doc_id").eqNullSafe(F.col("_id")))
                  .select("node", F.arrow_udf(shingle_set, "array<bigint>")("text").alias("s")).dropDuplicates(["node"]), "sets")


def likely_pairs(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The candidate pairs (a, b) that pass the sequential test on their signatures."""
    side = lambda name: classes.select(F.col("node").alias(name), F.col("signature").alias(f"{name}_signature"))
    return stored(pairs.join(side("b"), "b").join(side("a"), "a")
                  .where(promising(percent)("a_signature", "b_signature")).select("a", "b"), "likely")


def verified_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets reach the threshold."""
    side = lambda name: sets.select(F.col("node").alias(name), F.col("s").alias(f"{name}_set"))
    shared = F.size(F.array_intersect("a_set", "b_set"))
    union = F.size("a_set") + F.size("b_set") - shared
    return pairs.join(side("b"), "b").join(side("a"), "a").where(100 * shared >= percent * union).select("a", "b")


def pairs_across_components(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Every pair (a, b) of different components in ``placed`` (node, component, hub) that may reach the threshold.

    Sets of n and m shingles are similar if they differ in at most
    (100 - percent) / (100 + percent) * (n + m) of them. Nodes with the same hub
    are described by what they do not have in common with it, all others by
    their shingles. How much two such descriptions must share follows from their
    sizes, and it is more than nothing: both nodes would be linked with the hub
    otherwise. So similar nodes share one of their rarest items. An item's
    nodes outside its largest component are paired with those of its other
    components, if the items that follow it in both could still suffice when
    it is the first that they share.
    """
    hub_sets = sets.select(F.col("node").alias("hub"), F.col("s").alias("h"))
    apart = F.concat(F.array_except("s", "h"), F.array_except("h", "s"))
    described = (placed.join(sets, "node").join(hub_sets, "hub").select(
        "node", "component", "hub", F.size("s").alias("n"),
        F.explode(F.array(F.struct(F.lit(None).cast("long").alias("origin"), F.col("s").alias("d")),
                          F.struct(F.col("hub").alias("origin"), apart.alias("d")))).alias("by"))
        .select("node", "component", "hub", "n", F.coalesce("by.origin", F.lit(-1)).alias("origin"),
                F.size("by.d").alias("size"), F.explode("by.d").alias("item")))
    described = stored(described, "described")
    item = ["origin", "item"]
    common = described.groupBy(*item).agg(F.count("*").alias("nodes")).where("nodes > 1")
    of_node = Window.partitionBy("node", "origin")
    # Items of a single node come first of all and match nothing.
    at = F.row_number().over(of_node.orderBy("nodes", "item")) + F.col("size") - F.count("*").over(of_node)
    rare = stored(described.join(common, item).withColumn("left", F.col("size") - at + 1)
                  .where(F.col("left") * percent >= F.col("size") * percent - F.col("n") * (100 - percent)).drop("nodes"), "rare")
    parts = rare.groupBy(*item, "component").agg(F.count("*").alias("nodes"))
    top = (parts.groupBy(*item).agg(F.max(F.struct("nodes", "component")).alias("top"), F.count("*").alias("k"))
           .where("k > 1").select(*item, F.col("top.component").alias("top")))
    split = rare.join(top, item)
    outside = split.where("component <> top").select(
        *item, F.col("node").alias("a"), *[F.col(c).alias(f"a_{c}") for c in ("component", "hub", "n", "size", "left")])
    others = split.withColumnRenamed("node", "b")
    enough = (2 * F.least("a_left", "left") * (100 + percent)
              >= (F.col("a_size") + F.col("size")) * (100 + percent) - (F.col("a_n") + F.col("n")) * (100 - percent))
    return (outside.join(others, item).where("a_component <> component and (component = top or a < b)")
            .where("origin >= 0 or a_hub <> hub").where(enough)
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def buckets_and_hubs(classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(band, key, node) of all classes that share a band with others, and one hub (a, b) for each that heads not all its buckets.

    What differs least from the rest of a group shares the most bands with it,
    so it heads the group's buckets and links the most texts.
    """
    rows = classes.select("node", F.posexplode("bands").alias("band", "key"))
    bucket = ["band", "key"]
    members = rows.join(rows.groupBy(*bucket).agg(F.count("*").alias("n")).where("n > 1"), bucket)
    members = stored(members.join(members.groupBy("node").agg(F.sum("n").alias("weight")), "node").drop("n"), "buckets")
    heads = members.groupBy(*bucket).agg(F.max(F.struct("weight", "node")).alias("head"))
    hubs = members.join(heads, bucket).where("node <> head.node").groupBy("node").agg(F.max("head").alias("head"))
    return members.drop("weight"), stored(hubs.select(F.col("node").alias("a"), F.col("head.node").alias("b")), "hubs")


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """(doc_id, text_hash, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    Documents are linked when their sets of five-word runs have a Jaccard
    similarity of at least ``percent`` hundredths. ``component_id`` is the
    smallest id reachable over links, and ``kept`` marks the document that has
    it. NULL ids come after all others: such a row is kept only if nothing
    that it is linked with has an id, and ``component_id`` is NULL then. Among
    rows of one id, or of none, the smallest ``text_hash`` (xxhash64) decides,
    so only rows that repeat both id and text are kept together. NULL texts and
    texts without words are linked with nothing and kept.
    """
    docs = docs.select("doc_id", "text")
    sketches = stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.arrow_udf(sketch, SKETCH)("text").alias("s"))
                      .select("doc_id", "text_hash", "s.*"), "sketches")
    key = ["n_shingles", "first", "second"]
    order = [F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash"]
    classes = stored(sketches.where("n_shingles > 0").groupBy(*key)
                     .agg(F.min(F.struct(*order, "bands", "signature")).alias("m"))
                     .select(*key, "m.*").drop("unnamed").withColumn("node", F.monotonically_increasing_id()), "classes")

    members, hubs = buckets_and_hubs(classes)
    sets = sets_of(docs, classes, members.select("node"))
    near_hub = likely_pairs(hubs, classes, percent)
    found = connected_components(verified_links(near_hub, sets, percent))
    placed = stored(members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node")), "placed")
    mixed = placed.groupBy("band", "key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    placed = (placed.join(mixed, ["band", "key"]).select("node", "component").distinct()
              .join(near_hub.select(F.col("a").alias("node"), F.col("b").alias("hub")), "node", "left")
              .withColumn("hub", F.coalesce("hub", "node")))
    rest = likely_pairs(pairs_across_components(placed, sets, percent), classes, percent)
    more = stored(verified_links(rest, sets, percent), "verified")
    if not more.isEmpty():
        found = connected_components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))

    named = stored(classes.select(*key, "node", F.struct(*order).alias("row")).join(found, "node", "left")
                   .select(*key, "row", F.coalesce("component", "node").alias("component")), "named")
    first = named.groupBy("component").agg(F.min("row").alias("first_row"))
    named = named.join(first, "component").select(*key, "first_row")
    alone = F.col("first_row").isNull()
    return sketches.select("doc_id", "text_hash", *key).join(named, key, "left").select(
        "doc_id", "text_hash", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("first_row.doc_id")).alias("component_id"),
        (alone | F.col("doc_id").eqNullSafe(F.col("first_row.doc_id")) & (F.col("text_hash") == F.col("first_row.text_hash")))
        .alias("kept"))


def near_duplicate_classes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document, at a similarity of 0.85."""
    return near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")), percent=85).drop("text_hash")
