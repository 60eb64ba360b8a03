"""Benchmark decontamination: find benchmark passages in documents despite small edits.

By the q-gram lemma, a passage of m characters that occurs with at most e
edits shares at least m + 1 - q (e + 1) q-grams with the place, all of them on
e + 1 neighbouring diagonals (text position minus passage position). Shared
q-grams are counted in overlapping bands of diagonals; only bands that reach
the bound are verified by an alignment that stays inside the band.

Passages too short for a single edit are found as runs of whole words, by the
codes of such runs.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depadopt.llm.words import PUNCTUATION, mix, text_blocks, words_of
from depadopt.storage import table_path

Q = 8
EDIT_SHARE = 0.05
#: Passages from this length on may have an edit.
LEAST_CHARACTERS = round(1 / EDIT_SHARE)
BENCHMARK_BLOCK = 4 << 20

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[PUNCTUATION] = 32


def normalise(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes with A-Z in lower case and every run of blanks and punctuation as one blank."""
    folded = _FOLD[data]
    blank = folded == 32
    keep = np.ones(len(data), dtype=bool)
    keep[1:] = ~(blank[1:] & blank[:-1])
    places = np.concatenate(([0], np.cumsum(keep)))
    return folded[keep], places[offsets]


def qgrams(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number."""
    n = len(data) - Q + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.empty(n, np.uint64)
    for shift in range(min(Q, n)):
        part = data[shift:shift + (len(data) - shift) // Q * Q].view(np.uint64) if shift == 0 else (
            np.frombuffer(data[shift:].tobytes(), np.uint8)[:(len(data) - shift) // Q * Q].view(np.uint64))
        out[shift::Q] = part[:len(out[shift::Q])]
    return out


def word_runs(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all runs of ``size`` words inside the normalised texts, and the text of each."""
    words = words_of(data, offsets, PUNCTUATION)
    n = max(0, len(words.code) - size + 1)
    codes = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        codes = mix(codes * np.uint64(31) + words.code[i:i + n])
    text = np.searchsorted(words.first, np.arange(len(words.code)), side="right") - 1
    inside = text[:n] == text[size - 1:size - 1 + n]
    return codes[inside], text[:n][inside]


def banded_edits(passage: np.ndarray, text: np.ndarray, most: int) -> int:
    """Fewest edits that turn the passage into some part of ``text``, or ``most`` + 1 if there are more.

    ``text`` is the band around the passage's diagonals, so every cell of a row is in the band.
    """
    steps = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, dtype=np.int64)
    for i, c in enumerate(passage):
        new = np.minimum(row + 1, np.concatenate(([i + 1], row[:-1] + (text != c))))
        row = np.minimum.accumulate(new - steps) + steps
        if row.min() > most:
            return most + 1
    return min(int(row.min()), most + 1)


class PassageIndex:
    """q-grams of a bounded block of passages, and the search for the passages in texts."""

    def __init__(self, passages: list[str]) -> None:
        self.passages = []
        #: Per number of words, the codes of short passages and which passages have them.
        self.short: dict[int, dict[int, list[int]]] = {}
        grams, owners, places = [], [], []
        for i, passage in enumerate(passages):
            data = np.frombuffer(passage.encode(), np.uint8)
            data = np.frombuffer(normalise(data, np.array([0, len(data)]))[0].tobytes().strip(b" "), np.uint8)
            self.passages.append(data)
            if len(data) >= LEAST_CHARACTERS:
                found = qgrams(data)
                grams.append(found)
                owners.append(np.full(len(found), i))
                places.append(np.arange(len(found)))
            elif len(data):
                ends = np.array([0, len(data)])
                size = len(words_of(data, ends, PUNCTUATION).code)
                self.short.setdefault(size, {}).setdefault(int(word_runs(data, ends, size)[0][0]), []).append(i)
        sizes = np.array([len(p) for p in self.passages], dtype=np.int64)
        self.edits = (sizes * EDIT_SHARE).astype(np.int64)
        self.least = np.maximum(1, sizes + 1 - Q * (self.edits + 1))
        self.band = int(max(self.edits, default=0)) + 1
        # A place that holds a passage, cut into windows, has this many hits of any passage in one of them.
        reach = (sizes + self.edits)[sizes >= LEAST_CHARACTERS]
        self.reach = int(max(reach, default=0))
        self.window = int(min(reach, default=2)) // 2
        self.dense = min((-(-self.least[sizes >= LEAST_CHARACTERS] // -(-reach // self.window))).tolist(), default=1)
        grams = np.concatenate([*grams, np.empty(0, np.uint64)])
        order = np.argsort(grams, kind="stable")
        self.grams, self.first = np.unique(grams[order], return_index=True)
        self.first = np.append(self.first, len(grams))
        self.owners = np.concatenate([*owners, np.empty(0, np.int64)]).astype(np.int64)[order]
        self.places = np.concatenate([*places, np.empty(0, np.int64)]).astype(np.int64)[order]
        self.maybe = np.zeros(1 << 22, dtype=bool)
        self.maybe[self._slot(self.grams)] = True

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)

    def crowded(self, at: np.ndarray) -> np.ndarray:
        """Which of the hits at positions ``at`` lie close to a window with enough hits to belong to a passage."""
        if len(at) < self.dense:
            return np.zeros(len(at), dtype=bool)
        full = at[self.dense - 1:] - at[:len(at) - self.dense + 1] < self.window
        centres = at[:len(full)][full]
        after = np.searchsorted(centres, at - self.reach - self.window)
        return np.searchsorted(centres, at + self.reach, side="right") > after

    def search(self, data: np.ndarray, offsets: np.ndarray) -> list[list[tuple[int, int]]]:
        """(passage, edits) of every passage in each text, once each."""
        out: list[list[tuple[int, int]]] = [[] for _ in offsets[1:]]
        data, offsets = normalise(data, offsets)
        for size, codes in self.short.items():
            found, texts = word_runs(data, offsets, size)
            hit = np.isin(found, np.fromiter(codes, np.uint64, len(codes)))
            for code, text in sorted(set(zip(found[hit].tolist(), texts[hit].tolist()))):
                out[text] += [(i, 0) for i in codes[code]]
        grams = qgrams(data)
        if not len(self.grams) or not len(grams):
            return out
        at = np.flatnonzero(self.maybe[self._slot(grams)])
        found = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        hit = self.grams[found] == grams[at]
        at, found = at[hit], found[hit]
        near = self.crowded(at)
        at, found = at[near], found[near]
        many = self.first[found + 1] - self.first[found]
        posting = np.repeat(self.first[found] - np.cumsum(many) + many, many) + np.arange(many.sum())
        owner, at = self.owners[posting], np.repeat(at, many)
        diagonal = at - self.places[posting] + len(data)  # never negative
        # Bands of twice the width, each beginning in the middle of the one before.
        band = diagonal // self.band
        keys = np.concatenate((band, band - 1)) * len(self.passages) + np.concatenate((owner, owner))
        keys, counts = np.unique(keys, return_counts=True)
        keys = keys[counts >= self.least[keys % len(self.passages)]]
        best: dict[tuple[int, int], int] = {}
        for key in keys.tolist():
            low, i = key // len(self.passages) * self.band - len(data), key % len(self.passages)
            passage, most = self.passages[i], int(self.edits[i])
            # A band may reach into two texts; each is searched on its own.
            start, stop = max(0, low), low + 2 * self.band + len(passage) + most
            for text in range(int(np.searchsorted(offsets, start, side="right")) - 1, int(np.searchsorted(offsets, stop))):
                if text >= len(out) or best.get((text, i), most + 1) == 0:
                    continue
                part = data[max(start, offsets[text]):min(stop, offsets[text + 1])]
                if len(part) + most < len(passage):
                    continue
                edits = 0 if passage.tobytes() in part.tobytes() else banded_edits(passage, part, most)
                if edits <= most:
                    best[text, i] = min(edits, best.get((text, i), edits))
        for (text, i), edits in sorted(best.items()):
            out[text].append((i, edits))
        return out


def searcher(index: Broadcast):
    """A function on Arrow columns that searches texts for the passages of a broadcast (index, ids of its passages)."""

    def search(texts: pa.Array) -> pa.Array:
        passages, ids = index.value
        rows = [hits for _, _, data, offsets in text_blocks(texts) for hits in passages.search(data, offsets)]
        ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
        found = np.array([hit for hits in rows for hit in hits], dtype=np.int32).reshape(-1, 2)
        return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(
            [ids.take(pa.array(found[:, 0])), pa.array(found[:, 1])], ["item_id", "edits"]))

    return search


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, edits): every benchmark item (item_id, text) found in a whole document.

    Case, punctuation and white space do not count; up to a twentieth of an item's
    characters (bytes of UTF-8) may be edited. Items with fewer than
    ``LEAST_CHARACTERS`` of them, which leave no room for an edit, must occur in
    whole words; NULL ones and those without words are not found.
    NULL and empty documents hold nothing; repeated rows are reported each
    time. The benchmark is taken in blocks of about ``BENCHMARK_BLOCK``
    bytes, the only data every task receives.
    """
    benchmark = benchmark.where("text is not null").select("item_id", "text")
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BENCHMARK_BLOCK))
    hits = f"array<struct<item_id:{benchmark.schema['item_id'].dataType.simpleString()},edits:int>>"
    found = []
    for block in range(blocks):
        items = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item_id", "text").toArrow()
        index = docs.sparkSession.sparkContext.broadcast(
            (PassageIndex(items["text"].to_pylist()), items["item_id"].combine_chunks()))
        found.append(docs.select("doc_id", F.explode(F.arrow_udf(searcher(index), hits)("text")).alias("hit"))
                     .select("doc_id", "hit.item_id", "hit.edits"))
    return reduce(DataFrame.union, found)


def benchmark_leaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the item and the number of edits."""
    return find_benchmark_passages(spark.read.parquet(table_path(tables_dir, "documents")),
                                   spark.read.parquet(table_path(tables_dir, "benchmark")))
