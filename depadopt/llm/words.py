"""Words of UTF-8 texts as 64-bit codes, computed for many texts at once.

Python tasks receive texts as Arrow columns. Instead of building a Python
string per word, the functions here work on the column's bytes with numpy: a
running polynomial hash of all bytes gives the code of any byte range as a
difference of two entries. Codes are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C1B  # odd, so it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)


def _byte_codes() -> np.ndarray:
    """A fixed random code per byte; A-Z share the codes of a-z."""
    codes = np.random.Generator(np.random.PCG64(20240131)).integers(1, 1 << 63, 256, dtype=np.uint64)
    codes[65:91] = codes[97:123]
    return codes


BYTE_CODES = _byte_codes()
#: Bytes that separate words when only white space does: space, tab, line feed to carriage return.
WHITE_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
#: Bytes that separate words when punctuation does too: all ASCII but letters and digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

#: Powers of BASE and of its inverse: of the first STEP exponents, and of multiples of STEP. Products give all others.
STEP = 1 << 16


def _power_table(base: int, n: int) -> np.ndarray:
    table = np.full(n, base, dtype=np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


_SMALL = [_power_table(b, STEP) for b in (BASE, INVERSE)]


def _large_powers(inverse: bool, length: int) -> np.ndarray:
    return _power_table(pow((BASE, INVERSE)[inverse], STEP, 1 << 64), length // STEP + 1)


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole code (one-to-one)."""
    x = codes ^ (codes >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """Words of a run of texts: byte range and code of each, and where each text's words begin."""

    start: np.ndarray
    stop: np.ndarray
    code: np.ndarray
    first: np.ndarray
    _sums: np.ndarray

    def range_codes(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Codes of arbitrary byte ranges."""
        shift = _SMALL[1][start % STEP] * _large_powers(True, len(self._sums))[start // STEP]
        return mix((self._sums[stop] - self._sums[start]) * shift)


def words_of(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Split texts ``data[offsets[i]:offsets[i + 1]]`` at ``separators``, ignoring the case of A-Z."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~separators[data]
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    touching = edges[inside[edges] & inside[edges + 1]]  # one text ends and the next begins without a gap
    begins[touching] = ends[touching] = True
    start, stop = np.flatnonzero(begins), np.flatnonzero(ends)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    for power, at in zip(_large_powers(False, len(data)), range(0, len(data), STEP)):
        part = data[at:at + STEP]
        np.multiply(BYTE_CODES[part], _SMALL[0][:len(part)] * power, out=sums[at + 1:at + 1 + len(part)])
    np.cumsum(sums, out=sums)
    words = Words(start, stop, start, np.searchsorted(start, offsets), sums)
    words.code = words.range_codes(start, stop)
    return words


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts of about ``limit`` bytes: (from row, to row, bytes, offsets).

    NULL counts as an empty text. Temporary arrays stay proportional to the
    block, or to a single text where that is longer.
    """
    texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield at, to, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        at = to


def shingle_codes(words: Words, size: int) -> list[np.ndarray]:
    """Per text the codes of its distinct runs of ``size`` words, sorted.

    A text with fewer words gives one run of all its words; one without words gives none.
    """
    factors = mix(np.arange(1, size + 1, dtype=np.uint64))
    n = max(0, len(words.code) - size + 1)
    runs = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        runs += words.code[i:i + n] * (factors[i] | np.uint64(1))
    runs = mix(runs)
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= size:
            ordered = np.sort(runs[a:b - size + 1])
            fresh = np.ones(len(ordered), dtype=bool)
            np.not_equal(ordered[1:], ordered[:-1], out=fresh[1:])
            out.append(ordered[fresh])
        elif b > a:
            short = (words.code[a:b] * (factors[:b - a] | np.uint64(1))).sum(dtype=np.uint64)
            out.append(mix(np.array([short + np.uint64(b - a)], dtype=np.uint64)))
        else:
            out.append(runs[:0])
    return out
