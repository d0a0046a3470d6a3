"""Byte-level BPE: exact encoding by backtracking, decoding through an offset table.

A word's tokens are found left to right: take the longest token that starts
here, step back to a shorter one when it cannot stand beside its neighbour.
Two tokens can be neighbours if no merge would have joined them across their
border before both were complete; a sequence in which every pair can is
unique, and is what repeated merging gives. Each position is given up at most
once, so the time is linear in the word.
"""

from __future__ import annotations

import functools
import json
import os

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The split of byte-level BPE: contractions, words, numbers and symbols with one leading space, white space.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CACHED_WORDS = 150_000
CACHED_PAIRS = 1 << 18
LONGEST_CACHED = 40
DECODE_BLOCK = 1 << 20
TEXT_BLOCK = 256  # texts per batch that leaves a task


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file: printable
    bytes stand for themselves, the others follow from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """The bytes of each token, and decoding, which needs nothing else."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        self.read(spec["model"]["vocab"], {t["content"]: t["id"] for t in spec["added_tokens"]}, spec["model"]["merges"])

    def read(self, vocab: dict[str, int], special: dict[str, int], merges: list) -> None:
        letters = byte_letters()
        self.bytes_of = [b""] * (1 + max([*vocab.values(), *special.values()]))
        for token, i in vocab.items():
            self.bytes_of[i] = bytes(letters[c] for c in token)
        for text, i in special.items():
            self.bytes_of[i] = text.encode()
        self.size_of = np.array([len(b) for b in self.bytes_of], dtype=np.int64)
        self.start_of = np.cumsum(self.size_of) - self.size_of
        self.table = np.frombuffer(b"".join(self.bytes_of), dtype=np.uint8)

    def decode(self, packed: bytes | None) -> str:
        ids, out = np.frombuffer(packed or b"", dtype="<u4"), []
        for i in range(0, len(ids), DECODE_BLOCK):
            block = ids[i:i + DECODE_BLOCK]
            sizes = self.size_of[block]
            ends = np.cumsum(sizes)
            places = np.repeat(self.start_of[block] - ends + sizes, sizes) + np.arange(ends[-1])
            out.append(self.table[places].tobytes())
        return b"".join(out).decode("utf-8", "replace")


class Tokenizer(Vocabulary):
    """Encodes text to packed little-endian 32-bit ids, and back."""

    def read(self, vocab: dict[str, int], special: dict[str, int], merges: list) -> None:
        super().read(vocab, special, merges)
        self.special = special
        ids = {self.bytes_of[i]: i for i in vocab.values()}
        self.joined: dict[tuple[int, int], int] = {}  # pair -> rank of its merge
        self.made_of: dict[int, tuple[int, int, int]] = {}  # token -> left, right, rank
        for rank, merge in enumerate(merges):
            left, right = (vocab[x] for x in (merge.split(" ") if isinstance(merge, str) else merge))
            token = ids[self.bytes_of[left] + self.bytes_of[right]]
            if token in self.made_of:
                raise ValueError(f"token {token} has more than one merge")
            self.joined[left, right] = rank
            self.made_of[token] = (left, right, rank)
        self.shorter = {i: next((ids[b[:n]] for n in range(len(b) - 1, 0, -1) if b[:n] in ids), None)
                        for b, i in ids.items()}
        # Over reversed text, the longest match that ends at a place is the longest token that starts there.
        self.matches = ahocorasick.Automaton()
        for b, i in ids.items():
            self.matches.add_word(b[::-1].decode("latin-1"), i)
        self.matches.make_automaton()
        self.sizes = [len(b) for b in self.bytes_of]
        self.packed = [i.to_bytes(4, "little") for i in range(len(self.sizes))]
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.fits = functools.lru_cache(maxsize=CACHED_PAIRS)(self._fits)
        self.known: dict[str, bytes] = {}

    def _border(self, token: int, side: int) -> list[tuple[int, float]]:
        """The parts that stand at one side of ``token`` while it is being
        merged, each with the rank of the merge that ends it."""
        parts, until = [(token, float("inf"))], 0
        while token in self.made_of:
            *halves, until = self.made_of[token]
            token = halves[side]
            parts.append((token, until))
        return parts

    def _fits(self, left: int, right: int) -> bool:
        """Whether no merge joins the two across their border. Of equal merges
        the leftmost comes first."""
        for a, a_until in self._border(left, 1):
            for b, b_until in self._border(right, 0):
                rank = self.joined.get((a, b))
                if rank is not None and rank < a_until and rank <= b_until:
                    return False
        return True

    def word_ids(self, word: bytes) -> list[int]:
        n = len(word)
        longest = [-1] * n
        for end, token in self.matches.iter(word[::-1].decode("latin-1")):
            if longest[n - 1 - end] < 0:  # of those that start at one place the longest comes first
                longest[n - 1 - end] = token
        path: list[int] = []
        dead, at, sizes = bytearray(n + 1), 0, self.sizes
        token = longest[0]
        while at < n:
            end = at + sizes[token]
            if not dead[end] and (not path or self.fits(path[-1], token)):
                path.append(token)
                at = end
                token = longest[at] if at < n else 0
            elif self.shorter[token] is not None:
                token = self.shorter[token]
            else:
                dead[at] = 1
                token = path.pop()
                at -= sizes[token]
        return path

    def _word(self, word: str) -> bytes:
        packed = b"".join([self.packed[i] for i in self.word_ids(word.encode("utf-8", "replace"))])
        if len(word) <= LONGEST_CACHED:
            if len(self.known) >= CACHED_WORDS:
                self.known.clear()
            self.known[word] = packed
        return packed

    def forget(self) -> None:
        """Give up what was kept for speed; Python workers outlive their tasks."""
        self.known.clear()
        self.fits.cache_clear()

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        parts = self.specials.split(text) if self.specials else [text]
        known, out = self.known.get, []
        for part in parts:
            if part in self.special:
                out.append(self.packed[self.special[part]])
            else:
                out.extend(known(w) or self._word(w) for w in WORDS.findall(part))
        return b"".join(out)


@functools.lru_cache(maxsize=2)
def load(spec: str, kind: type = Tokenizer) -> Vocabulary:
    return kind(spec)


def vocabulary(path: str | None = None) -> str:
    """The content of a tokenizer file; by default byte_bpe_50k.json in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, text: str = "text", into: str = "token_ids", path: str | None = None) -> DataFrame:
    """Add ``into``: the text's token ids, packed as little-endian unsigned
    32-bit integers. A null or empty text has none; an existing column of that
    name is replaced. The vocabulary (fixed size) travels with the job."""
    spec = docs.sparkSession.sparkContext.broadcast(vocabulary(path))

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        tokenizer = load(spec.value)
        return pd.Series([tokenizer.encode(t) for t in texts], dtype=object)

    # Declared so that the ids are not computed again for every column that uses them.
    return docs.withColumn(into, encode.asNondeterministic()(F.col(text)))


def encode_and_decode(docs: DataFrame, text: str = "text", into: str = "token_ids", decoded: str = "decoded", path: str | None = None) -> DataFrame:
    """As `encode_texts` and then `decode_ids`, in one Python worker per task."""
    spec = docs.sparkSession.sparkContext.broadcast(vocabulary(path))

    kept = docs.drop(into, decoded)
    schema = T.StructType([*kept.schema.fields, T.StructField(into, T.BinaryType()), T.StructField(decoded, T.StringType())])

    def both(batches):
        tokenizer = load(spec.value)
        try:
            for batch in batches:
                for start in range(0, batch.num_rows, TEXT_BLOCK):
                    rows = batch.slice(start, TEXT_BLOCK)
                    ids = [tokenizer.encode(t) for t in rows.column(text).to_pylist()]
                    texts = [tokenizer.decode(i) for i in ids]
                    yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(ids, pa.binary()), pa.array(texts, pa.string())], schema.names)
        finally:
            tokenizer.forget()

    return kept.mapInArrow(both, schema)


def decode_ids(docs: DataFrame, ids: str = "token_ids", into: str = "decoded", path: str | None = None) -> DataFrame:
    """Add ``into``: the text that packed token ids stand for; null ids give an empty text."""
    spec = docs.sparkSession.sparkContext.broadcast(vocabulary(path))

    @F.pandas_udf("string")
    def decode(packed: pd.Series) -> pd.Series:
        tokenizer = load(spec.value, Vocabulary)
        return pd.Series([tokenizer.decode(p) for p in packed], dtype=object)

    return docs.withColumn(into, decode(F.col(ids)))
