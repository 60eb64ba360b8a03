"""Spelling variants: words that differ by one letter, grouped under the most frequent one.

Two such words agree in front of the edit and behind it, so pairs are sought
only among words that share one half. Where many words do, the other half is
halved again. Within a bucket the words lie in a trie whose levels are letter
groups and whose branches are the counts of a group's letters. One edit adds at
most one letter and removes at most one, so a depth-first search may spend one
surplus and one deficit in all. The words at the leaves it reaches are compared
in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depadopt.llm.tables import stored

MIN_LETTERS, MIN_COUNT = 5, 3
#: A form must be this many times as frequent as its variant.
LEAD = 2
#: Words above which a bucket is split again.
BUCKET = 500
#: Levels of the trie; letters of no group are not counted, which only lets more words through to the comparison.
LETTER_GROUPS = ("e", "n", "a", "o", "i", "t", "rs", "huldc")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = r"[A-Za-zÀ-ÿ]+"
_GROUP_OF = bytes(next((i for i, group in enumerate(LETTER_GROUPS) if chr(letter) in group), len(LETTER_GROUPS)) for letter in range(256))
FOUND = "array<struct<word:string,n:bigint,n_near:bigint,best:struct<below:bigint,form:string>>>"


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) of the runs of Latin letters in all texts, A-Z lower-cased."""
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(f"({LETTERS})"))).alias("run"))
    return (runs.where(F.length("run") >= min_letters).groupBy("run").agg(F.count("*").alias("n"))
            .groupBy(F.translate("run", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def edit_place(short: str, long: str) -> int | None:
    """Where ``long`` differs from ``short`` by one replaced or inserted letter; None unless by exactly one."""
    at = 0
    for a, b in zip(short, long):
        if a != b:
            break
        at += 1
    if short == long or short[at + (len(short) == len(long)):] != long[at + 1:]:
        return None
    return min(at, len(short) - 1)


class VariantTrie:
    """Words by their letter counts. Nodes are dictionaries from count to child; leaves are lists of words."""

    def __init__(self) -> None:
        self.root: dict = {}

    @staticmethod
    def counts(letters: str) -> list[int]:
        groups = letters.encode("latin-1", "replace").translate(_GROUP_OF)
        return [groups.count(i) for i in range(len(LETTER_GROUPS))]

    def add(self, counts: list[int], word: str) -> None:
        node = self.root
        for count in counts[:-1]:
            node = node.setdefault(count, {})
        node.setdefault(counts[-1], []).append(word)

    def search(self, counts: list[int]) -> list[str]:
        """Words with at most one letter more and one less."""
        found: list[str] = []
        todo = [(self.root, 0, 1, 1)]
        while todo:
            node, level, surplus, deficit = todo.pop()
            if level == len(counts):
                found += node
                continue
            count = counts[level]
            if count in node:
                todo.append((node[count], level + 1, surplus, deficit))
            if surplus and count + 1 in node:
                todo.append((node[count + 1], level + 1, 0, deficit))
            if deficit and count - 1 in node:
                todo.append((node[count - 1], level + 1, surplus, 0))
        return found


def near_words(words: list[tuple[str, int]], size: int, start: int, stop: int) -> list[tuple]:
    """Per word of a bucket the number of near ones and the best of them, as (-n, word).

    Words have ``size`` letters or one more. Only edits at ``start`` to ``stop``
    count, and only pairs whose shorter word has ``size`` letters: all others
    belong to other buckets.
    """
    trie, n = VariantTrie(), dict(words)
    near = {word: [0, (0, "")] for word in n}
    for word in sorted(n, key=len):
        counts = trie.counts(word[start:len(word) - (size - stop)])
        for other in trie.search(counts):
            place = edit_place(other, word)
            if place is not None and start <= place < stop:
                for a, b in ((word, other), (other, word)):
                    near[a][0] += 1
                    near[a][1] = min(near[a][1], (-n[b], b))
        if len(word) == size:
            trie.add(counts, word)
    return [(word, n[word], count, *best) for word, (count, best) in near.items() if count]


def _search_buckets(words: pa.Array, size: pa.Array, start: pa.Array, stop: pa.Array) -> pa.Array:
    pairs = list(zip(*(field.to_pylist() for field in words.flatten().flatten())))
    ends = np.cumsum(words.value_lengths()).tolist()
    found, sizes = [], [0]
    for begin, end, *window in zip([0, *ends], ends, size.to_pylist(), start.to_pylist(), stop.to_pylist()):
        found += near_words(pairs[begin:end], *window)
        sizes.append(len(found))
    word, n, near, below, form = zip(*found) if found else [()] * 5
    best = pa.StructArray.from_arrays([pa.array(below, pa.int64()), pa.array(form, pa.string())], ["below", "form"])
    rows = pa.StructArray.from_arrays([pa.array(word, pa.string()), pa.array(n, pa.int64()), pa.array(near, pa.int64()), best],
                                      ["word", "n", "n_near", "best"])
    return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), rows)


def halves(words: DataFrame) -> DataFrame:
    """Every row twice: with the edit in the second half of its window, and in the first."""
    middle = F.floor((F.col("start") + F.col("stop")) / 2).cast("int")
    windows = F.array(F.struct(middle.alias("start"), "stop"), F.struct("start", middle.alias("stop")))
    return (words.select("word", "n", "size", F.explode(windows).alias("w")).select("word", "n", "size", "w.*")
            .where("start < stop"))


def bucket_key() -> list[Column]:
    """What words of a bucket share: the window, and the letters in front of it and behind it."""
    return [F.col("size"), F.col("start"), F.col("stop"), F.left("word", F.col("start")).alias("before"),
            F.right("word", F.col("size") - F.col("stop")).alias("after")]


def near_counts(words: DataFrame, bucket: int = BUCKET) -> DataFrame:
    """(word, n_near, best) of the words (word, n) that have a near one.

    Buckets with more than ``bucket`` words are halved again, at last down to
    a single letter, where no more words can meet than there are letters. So no
    bucket outgrows a task, and none is cut short.
    """
    length = F.length("word")
    left = halves(words.select("word", "n", F.explode(F.array(length, length - 1)).alias("size"))
                  .select("word", "n", "size", F.lit(0).alias("start"), F.col("size").alias("stop")))
    found = None
    while True:
        left = stored(left, "word-windows")
        keys = left.groupBy(*bucket_key()).agg(F.count("*").alias("words")).where("words > 1")
        full = stored(keys.where((F.col("words") > bucket) & (F.col("stop") - F.col("start") > 1)), "full-buckets")
        names = ["size", "start", "stop", "before", "after"]
        rows = left.select("word", "n", *bucket_key())
        small = rows if full.isEmpty() else rows.join(full, names, "left_anti")
        searched = (small.groupBy(*names).agg(F.collect_list(F.struct("word", "n")).alias("words")).where(F.size("words") > 1)
                    .select(F.explode(F.arrow_udf(_search_buckets, FOUND)("words", "size", "start", "stop")).alias("f"))
                    .select("f.*"))
        searched = stored(searched, "near-words")
        found = searched if found is None else found.union(searched)
        if full.isEmpty():
            return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
        left = halves(rows.join(full, names, "left_semi").select("word", "n", "size", "start", "stop"))


def group_variants(words: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every row of ``words`` (word, n), whose words are distinct.

    Words are near if they differ by exactly one inserted, deleted or replaced
    letter. ``form`` is the most frequent near word (of equal ones the least),
    if it is ``LEAD`` times as frequent as the word; ``root`` is the last word
    on the way from form to form, or the word itself. NULL words are dropped;
    an empty table gives an empty one.
    """
    words = words.where("word is not null").select("word", "n")
    near = near_counts(words)
    lead = -F.col("best.below") >= LEAD * F.col("n")
    grouped = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(lead, F.col("best.form")).alias("form"),
        F.when(lead, -F.col("best.below")).alias("form_n")), "word-forms")
    # Frequency doubles from form to form, so ways are short, and every round halves them.
    ways = grouped.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(ways.join(ahead, "root", "left"), "word-roots")
        ways = further.select("word", F.coalesce("next", "root").alias("root"))
        if further.where("next is not null").isEmpty():
            break
    return grouped.join(ways, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """``group_variants`` of the words in ``docs`` (text) with ``MIN_LETTERS`` letters or more that occur ``MIN_COUNT`` times.

    Whole texts are counted, those of repeated rows each time; NULL and empty
    texts have no words, and other columns are not read.
    """
    return group_variants(stored(count_words(docs), "words"))
