"""Byte-pair encoding by a shared traversal of a trie of words.

In the encoding of a word, the tokens up to any point are exactly the encoding
of that prefix. So one token, the last, describes a prefix: the rest is the
encoding of the prefix before it. A depth-first walk through the trie of all
distinct words finds the last token of every prefix once, for all words that
share it. A token may follow another exactly when encoding the two
alone leaves them apart.
"""

from __future__ import annotations

import ctypes
import gc
import hashlib
import json
import os
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from depadopt.llm.words import text_blocks
from depadopt.storage import table_path

#: Pieces of text whose encoding a process remembers (more only if texts encoded together have more), and bytes of
#: text that it encodes together.
MAX_CACHED = 700_000
TEXT_BLOCK = 4 << 20
ENCODED = "struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>"


#: Latin letters but the dotted capital I, whose lower case is two characters.
LATIN = re.compile("[A-Za-z\u00c0-\u012f\u0131-\u024f]+")


class TrieEncoder:
    """Encodes texts with a word-level BPE vocabulary whose words end in a suffix such as ``</w>``.

    Splitting into words follows the tokenizer file itself, through its
    normaliser and pre-tokeniser; the encoding of words does not use the library.
    """

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        model = spec["model"]
        self.splitter = Tokenizer.from_str(definition)
        self.end = model.get("end_of_word_suffix") or ""
        self.vocab: dict[str, int] = model["vocab"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {(a, b): i for i, (a, b) in enumerate(pairs)}
        self.ids = {token: str(number) for token, number in self.vocab.items()}
        #: Length of the longest token with the same last four characters, inside and at the end of words.
        self.reach: tuple[dict[str, int], dict[str, int]] = ({}, {})
        for token in self.vocab:
            inside = not (self.end and token.endswith(self.end))
            body = token if inside else token[:-len(self.end)]
            for place in (0, 1) if not self.end else (0,) if inside else (1,):
                self.reach[place][body[-4:]] = max(len(body), self.reach[place].get(body[-4:], 3))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {number: token for token, number in self.ids.items()} | {str(n): t for t, n in self.special.items()}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        #: How the pre-tokeniser writes Latin letters, if it keeps runs of letters whole and in lower case.
        self.letters = self._latin_letters()
        self.follows: dict[tuple[str, str], bool] = {}
        #: Pieces of text between blanks and their ids as text.
        self.known: dict[str, str] = {}

    def _latin_letters(self) -> dict[int, str]:
        cut, normal = self.splitter.pre_tokenizer.pre_tokenize_str, self.splitter.normalizer.normalize_str
        letters = [c for c in map(chr, range(0x250)) if c.isalpha() and c.lower() == c]
        whole = "".join(letters)
        if len(cut(whole)) != 1 or normal("ABC" + whole) != "abc" + whole:
            return {}
        return {ord(c): cut(c)[0][0] for c in letters}

    def symbols(self, token: str) -> list[str]:
        """Single characters, the last one with the word end if the token has it."""
        if self.end and token.endswith(self.end):
            body = token[:-len(self.end)]
            return [*body[:-1], body[-1:] + self.end]
        return list(token)

    def may_follow(self, left: str, right: str) -> bool:
        """Whether merging both tokens' symbols by rank ends with just these two tokens."""
        parts = self.symbols(left) + self.symbols(right)
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        if len(self.follows) > 2 * MAX_CACHED:
            self.follows.clear()
        found = self.follows[left, right] = parts == [left, right]
        return found

    def encode_words(self, words: set[str]) -> dict[str, list[str]]:
        """Tokens of every word, finding the last token of each shared prefix once.

        Sorted words are their trie in depth-first order: what a word shares
        with the one before is the path that the walk does not leave, and
        ``last`` holds the last token of every prefix on it.
        """
        vocab, follows, ending = self.vocab, self.follows, self.end
        out: dict[str, list[str]] = {}
        last, previous = [""], ""
        for word in sorted(words):
            size, shared = len(word), 0
            for a, b in zip(previous, word):
                if a != b:
                    break
                shared += 1
            del last[min(shared, size - 1) + 1:]
            for stop in range(len(last), size + 1):
                suffix = ending if stop == size else ""
                reach = self.reach[stop == size].get(word[stop - 4:stop], 3) if stop > 3 else stop
                for start in range(max(0, stop - reach), stop):
                    token = word[start:stop] + suffix
                    if token in vocab:
                        fits = not start or follows.get((last[start], token))
                        if fits or fits is None and self.may_follow(last[start], token):
                            break
                else:
                    raise ValueError(f"the vocabulary lacks a symbol of {word!r}")
                if stop < size:
                    last.append(token)
            tokens, at = [token], start
            while at:
                tokens.append(last[at])
                at -= len(last[at])
            tokens.reverse()
            out[word] = tokens
            previous = word
        return out

    def split_words(self, chunks: set[str]) -> dict[str, list[str]]:
        """Words of every chunk, by the tokenizer file's own normaliser and pre-tokeniser.

        Words of Latin letters only are known to stay whole. Other chunks are
        handed over in one string, as blanks part words anyway; only those with
        other white space inside go one by one.
        """
        normal, cut = self.splitter.normalizer.normalize_str, self.splitter.pre_tokenizer.pre_tokenize_str
        out, rest = {}, []
        for chunk in chunks:
            if self.letters and chunk.isalpha() and (chunk.isascii() or LATIN.fullmatch(chunk)):
                lower = chunk.lower()
                out[chunk] = [lower if lower.isascii() else lower.translate(self.letters)]
            else:
                rest.append(chunk)
        plain = [c for c in rest if c.split() == [c]]
        out |= {c: [w for w, _ in cut(normal(c))] for c in set(rest).difference(plain)}
        if not plain:
            return out
        joined = normal(" ".join(plain))
        ends, at = [], -1
        for part in joined.split(" "):
            at += len(part) + 1
            ends.append(at)
        words = iter(cut(joined))
        word, place = next(words, ("", (at, at)))
        for chunk, end in zip(plain, ends, strict=True):
            found = out[chunk] = []
            while place[0] < end:
                found.append(word)
                word, place = next(words, ("", (at, at)))
        return out

    def learn(self, chunks: set[str]) -> None:
        """Encode pieces of text between blanks and remember their ids."""
        split = self.split_words(chunks)
        ids = self.ids
        encoded = {word: " ".join([ids[t] for t in tokens])
                   for word, tokens in self.encode_words({w for found in split.values() for w in found}).items()}
        for chunk, found in split.items():
            self.known[chunk] = encoded[found[0]] if len(found) == 1 else " ".join([encoded[w] for w in found])

    def encode(self, texts: list[str]) -> Iterator[str]:
        """The ids of every text, joined by blanks. Words new to the encoder are learnt together first."""
        parts = [self.special_pattern.split(t) if self.special_pattern else [t] for t in texts]
        parts = [[self.special[p] if i % 2 else p.replace("\n", " ").split(" ") for i, p in enumerate(x)] for x in parts]
        chunks = {c for text in parts for part in text[::2] for c in part}
        fresh = chunks.difference(self.known)
        if fresh:
            if len(self.known) + len(fresh) > MAX_CACHED:  # make room, but keep all pieces of these texts together
                self.known.clear()
                fresh = chunks
            self.learn(fresh)
        known = self.known
        for text in parts:
            out = []
            for i, part in enumerate(text):
                out += [str(part)] if i % 2 else [known[c] for c in part if known[c]]
            yield " ".join(out)

    def decode(self, ids: str) -> str:
        """The tokens of ids joined by blanks, also joined by blanks."""
        names = self.names
        return " ".join([names[i] for i in ids.split(" ")]) if ids else ""


_encoders: dict[str, TrieEncoder] = {}


def encoder_for(definition: str) -> TrieEncoder:
    """One encoder per process and vocabulary, kept between tasks."""
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = TrieEncoder(definition)
    return _encoders[definition]


def forget_encoders() -> None:
    """Drop this process's encoders and hand their memory back to the system.

    The C library keeps what it frees between blocks still in use. Python
    workers outlive their task, so without the last step an executor would be
    short of that memory in all later ones.
    """
    _encoders.clear()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (trim := getattr(ctypes.CDLL(None), "malloc_trim", None)):
        trim(0)


def _encode_texts(encoder: TrieEncoder, texts: pa.Array) -> pa.Array:
    rows = []
    gc.disable()  # tries and tables of words are many small objects without cycles
    try:
        for start, stop, _, _ in text_blocks(texts, TEXT_BLOCK):
            for ids in encoder.encode([t or "" for t in texts[start:stop].to_pylist()]):
                rows.append((ids.count(" ") + 1 if ids else 0, hashlib.sha256(ids.encode()).hexdigest(),
                             hashlib.sha256(encoder.decode(ids).encode()).hexdigest()))
    finally:
        gc.enable()
    names = ["n_tokens", "ids_sha256", "decoded_sha256"]
    return pa.StructArray.from_arrays(
        [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.string(), pa.string()))], names)


def encode_documents(docs: DataFrame, tokenizer_file: str, keep_words: bool = True) -> DataFrame:
    """``docs`` with n_tokens, ids_sha256 and decoded_sha256 of every whole ``text``.

    The checksums are those of the ids as decimals and of the decoded text
    (the tokens), each joined by single spaces. NULL and empty texts have no
    tokens. Columns of these names are replaced; repeated rows are encoded alike.
    Worker processes remember the words they know from task to task. Without
    ``keep_words`` they forget them after each task, which takes longer but
    leaves the memory to whatever runs next.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_for(definition.value)
        try:
            for texts in batches:
                yield _encode_texts(encoder, texts)
        finally:
            if not keep_words:
                del encoder
                forget_encoders()

    new = ["n_tokens", "ids_sha256", "decoded_sha256"]
    return (docs.select(*[c for c in docs.columns if c not in new], F.arrow_udf(encoded, ENCODED)("text").alias("_encoded"))
            .select(*[c for c in docs.columns if c not in new], "_encoded.*"))


def token_checksums_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and checksums of every document's encoding and decoding."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    encoded = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
