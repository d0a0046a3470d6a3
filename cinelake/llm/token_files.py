"""Token ids in compressed files that many tasks can decode at once.

Ids are entropy-coded by a range asymmetric numeral system. A dataset is a folder
of Parquet files. Each row holds a run of whole documents, in ascending order of
their ids, with one table of frequencies for all its blocks:

``part, before``
    Order of the runs; ``before`` counts the ids in earlier runs of the same part.
``doc_ids, sizes``
    The documents and their numbers of ids.
``frequencies``
    How often each id from 0 on occurs, scaled to a sum of 2^20, as 32-bit integers.
``blocks``
    Up to 2^20 ids each. ``lanes``: how many coder states take turns, id by id.
    ``words``: the coded ids as 32-bit words. ``states, starts``: the checkpoints,
    one for every 256 turns: all states, and the first word read from there.
    ``checksums``: crc32 of the ids from one checkpoint to the next.

A reader may start at any checkpoint; `decode_block` runs all of a block's
checkpoints side by side. Texts are put in order before they are encoded, so the
ids themselves are never shuffled or stored uncompressed.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from dataclasses import dataclass
from itertools import chain, filterfalse, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinelake.llm.bpe import vocabulary

END_ID = 2
SCALE_BITS = 20
TURNS = 256  # between checkpoints
BLOCK_IDS = 1 << 20
MOST_LANES = 1024
RUN_IDS = 1 << 23  # a run ends with the document that reaches this
LOWEST = np.uint64(1 << 31)  # states stay in 2^31 .. 2^63 and move 32 bits at a time
KNOWN_BYTES = 128 << 20
TEXT_BLOCK = 512
WORDS_AT_ONCE = 100  # the tokenizer's time for a word nearly doubles in texts of many thousands
WIDE_SPACE = re.compile(r" (?:\s|\Z)")
INNER_SPACE = re.compile(r"(?<!\s) (?=\S)")  # where other white space is near, only such a space parts words
BLOCK = "lanes int, words binary, states binary, starts array<long>, checksums array<long>"
RUNS = f"part long, before long, doc_ids array<long>, sizes array<long>, frequencies binary, blocks array<struct<{BLOCK}>>"


class WordEncoder:
    """Ids of whole texts by the tokenizers library. Byte-level tokens never reach across
    a space between two words, so words that came before are looked up. When the table of known
    words exceeds ``KNOWN_BYTES`` its older half stays, as frequent words come early."""

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values(), default=0) + 1, dtype=bool)  # ids whose token starts with a space
        self.opens[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self.known: dict[str, bytes] = {}
        self.size = 0

    def _ids(self, texts: list[str]) -> list[bytes]:
        each = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        packed, ends = np.fromiter(chain.from_iterable(each), dtype="<u4").tobytes(), np.cumsum([0] + [4 * len(i) for i in each]).tolist()
        return [packed[a:b] for a, b in zip(ends, ends[1:])]

    def _learn(self, new: list[str]) -> None:
        """Add new words, each with a space before it, to the known ones. Many are encoded
        as one text, which is faster; each starts at an id that opens with a space."""
        single = [w for w in new if w and " " not in w]
        texts = [" " + " ".join(single[i:i + WORDS_AT_ONCE]) for i in range(0, len(single), WORDS_AT_ONCE)]
        ids = np.frombuffer(b"" if any(s in t for s in self.special for t in texts) else b"".join(self._ids(texts)), dtype="<u4")
        starts = np.flatnonzero(self.opens[ids])
        if len(starts) == len(single):
            packed, ends = ids.tobytes(), [*(4 * starts).tolist(), 4 * len(ids)]
            self.known.update(zip(single, [packed[a:b] for a, b in zip(ends, ends[1:])]))
            new = [w for w in new if not w or " " in w]
        else:
            single = []
        self.known.update(zip(new, self._ids([" " + w for w in new])))
        self.size += sum(200 * len(words) + 5 * sum(map(len, words)) for words in (new, single))  # about what the objects and their slots take

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Packed little-endian 32-bit ids of each text; none for null."""
        texts = [t or "" for t in texts]
        words = [[t] if any(s in t for s in self.special) else INNER_SPACE.split(t) if WIDE_SPACE.search(t) else None for t in texts]
        split = pc.split_pattern(pa.array([t if w is None else "" for t, w in zip(texts, words)], pa.large_string()), " ")
        flat, ends = split.values, split.offsets.to_numpy()
        if any(words):
            flat = pa.chunked_array([part for i, w in enumerate(words) for part in ([flat[ends[i]:ends[i + 1]]] if w is None else [pa.array(w, pa.large_string())])]).combine_chunks()
            ends = np.cumsum([0] + [b - a if w is None else len(w) for a, b, w in zip(ends, ends[1:], words)])
        if self.size > KNOWN_BYTES:
            self.known = dict(islice(self.known.items(), len(self.known) // 2))
            self.size = sum(200 + 5 * len(w) for w in self.known)
        first = self._ids(flat.take(pa.array(ends[:-1])).to_pylist())
        inner = np.ones(len(flat), dtype=bool)
        inner[ends[:-1]] = False
        # Each different word is looked up once; its ids are then copied to all its places.
        each = flat.filter(pa.array(inner)).dictionary_encode()
        different = each.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(list(filterfalse(self.known.__contains__, different)))
        packed = [self.known[w] for w in different]
        sizes = np.fromiter(map(len, packed), dtype=np.int64) // 4
        places = each.indices.to_numpy()
        stops = np.concatenate([[0], np.cumsum(sizes[places])])
        ids = np.frombuffer(b"".join(packed), dtype="<u4")[
            np.repeat((np.cumsum(sizes) - sizes)[places] - stops[:-1], sizes[places]) + np.arange(stops[-1])]
        stops = stops[ends - np.arange(len(ends))]  # by text, whose first word is left out
        return [start + ids[a:b].tobytes() for start, a, b in zip(first, stops, stops[1:])]


@functools.lru_cache(maxsize=1)
def word_encoder(spec: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, so that later ones know the words of earlier ones."""
    return WordEncoder(spec)


@dataclass
class Frequencies:
    """Scaled frequency of each id, the sum of those before it, and the id at each place of the scale."""
    each: np.ndarray
    before: np.ndarray
    id_at: np.ndarray

    @classmethod
    def of(cls, frequencies: np.ndarray) -> Frequencies:
        each = frequencies.astype(np.uint64)
        return cls(each, np.cumsum(each) - each, np.repeat(np.arange(len(each), dtype=np.uint32), frequencies.astype(np.int64)))


def scaled(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to a sum of 2^SCALE_BITS; what occurs gets at least 1."""
    there = np.flatnonzero(counts)
    spare = (1 << SCALE_BITS) - len(there)
    if spare < 0:
        raise ValueError(f"more than {1 << SCALE_BITS} different ids")
    shares = counts[there] / counts.sum() * spare
    more = np.floor(shares).astype(np.int64)
    more[np.argsort(more - shares, kind="stable")[:spare - more.sum()]] += 1
    out = np.zeros(len(counts), dtype="<u4")
    out[there] = more + 1
    return out


def encode_block(ids: np.ndarray, table: Frequencies) -> dict:
    """One block's coded ids with checkpoints and checksums. The coder runs from
    the last id to the first, so that a decoder meets them in order."""
    lanes = min(max(1, len(ids) // TURNS), MOST_LANES)
    each, before = table.each[ids], table.before[ids]
    state, shift, scale = np.full(lanes, LOWEST), np.uint64(63 - SCALE_BITS), np.uint64(SCALE_BITS)
    pieces, states, written, turns = [], [], [], -(-len(ids) // lanes)
    for turn in range(turns - 1, -1, -1):
        f, c = each[turn * lanes:(turn + 1) * lanes], before[turn * lanes:(turn + 1) * lanes]
        s = state[:len(f)]  # the last turn may be short
        full = s >= f << shift
        pieces.append(s[full].astype("<u4"))
        s = np.where(full, s >> np.uint64(32), s)
        high, low = np.divmod(s, f)
        state[:len(f)] = (high << scale) + low + c
        if turn % TURNS == 0:
            states.append(state.copy())
            written.append(sum(map(len, pieces[-TURNS:])) if turn + TURNS <= turns else sum(map(len, pieces)))
    sizes = written[::-1]
    return {
        "lanes": lanes, "words": b"".join(p.tobytes() for p in reversed(pieces)),
        "states": np.stack(states[::-1]).astype("<u8").tobytes(), "starts": (np.cumsum(sizes) - sizes).tolist(),
        "checksums": [zlib.crc32(ids[i:i + TURNS * lanes].astype("<u4")) for i in range(0, len(ids), TURNS * lanes)],
    }


def decode_block(n: int, lanes: int, words: bytes, states: bytes, starts: list[int], checksums: list[int], table: Frequencies) -> np.ndarray:
    """The ``n`` ids of a block, from all checkpoints at once. Raises ValueError where a checksum differs."""
    words = np.append(np.frombuffer(words, dtype="<u4"), np.zeros(lanes, dtype=np.uint32)).astype(np.uint64)
    state = np.frombuffer(states, dtype="<u8").reshape(-1, lanes).copy()
    read, marks = np.array(starts, dtype=np.int64), len(starts)
    out = np.zeros((marks, TURNS, lanes), dtype=np.uint32)
    left = n - np.arange(marks)[:, None] * TURNS * lanes - np.arange(lanes)  # ids from here on, counted by lane
    mask, scale = np.uint64((1 << SCALE_BITS) - 1), np.uint64(SCALE_BITS)
    for turn in range(min(TURNS, -(-n // lanes))):
        place = state & mask
        ids = table.id_at[place]
        new = table.each[ids] * (state >> scale) + place - table.before[ids]
        there = left > turn * lanes
        low = (new < LOWEST) & there
        at = np.cumsum(low, axis=1)
        more = words[np.minimum(read[:, None] + at - low, len(words) - 1)]
        state = np.where(there, np.where(low, new << np.uint64(32) | more, new), state)
        read += at[:, -1]
        out[:, turn] = ids
    ids = out.reshape(-1)[:n]
    for i, checksum in enumerate(checksums):
        if zlib.crc32(ids[i * TURNS * lanes:(i + 1) * TURNS * lanes].astype("<u4")) != checksum:
            raise ValueError(f"checksum {i} of a block differs: the file is damaged")
    return ids


def encode_run(part: int, before: int, doc_ids: list, packed: list[bytes]) -> dict:
    """A row of the files: whole documents with their packed ids."""
    ids = np.frombuffer(b"".join(packed), dtype="<u4")
    frequencies = scaled(np.bincount(ids))
    table = Frequencies.of(frequencies)
    return {"part": part, "before": before, "doc_ids": doc_ids, "sizes": [len(p) // 4 for p in packed], "frequencies": frequencies.tobytes(),
            "blocks": [encode_block(ids[i:i + BLOCK_IDS], table) for i in range(0, len(ids), BLOCK_IDS)]}


def decode_run(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a row, and where each document ends."""
    ends, table = np.cumsum(row["sizes"]), Frequencies.of(np.frombuffer(row["frequencies"], dtype="<u4"))
    total = int(ends[-1])
    blocks = [decode_block(min(BLOCK_IDS, total - i * BLOCK_IDS), *[block[c] for c in ("lanes", "words", "states", "starts", "checksums")], table)
              for i, block in enumerate(row["blocks"])]
    return np.concatenate(blocks).astype("<u4"), ends


def write_tokens(docs: DataFrame, folder: str, doc_id: str = "doc_id", text: str = "text", path: str | None = None,
                 end_id: int = END_ID, partitions: int | None = None) -> None:
    """Write the ids of every text, each followed by ``end_id``, in ascending order
    of document ids, to ``folder``, which must not exist yet.

    Null and empty texts hold ``end_id`` alone. Documents without an id come first;
    repeated rows and ids are written each. An empty table gives files without
    documents; other columns are ignored. ``path`` names a byte-level tokenizer
    file, by default byte_bpe_50k.json in TOKENIZER_DIR.
    """
    spark = docs.sparkSession
    spec, end = spark.sparkContext.broadcast(vocabulary(path)), np.array([end_id], dtype="<u4").tobytes()
    number, numbers = pa.int64(), pa.list_(pa.int64())
    block = pa.struct({"lanes": pa.int32(), "words": pa.binary(), "states": pa.binary(), "starts": numbers, "checksums": numbers})
    schema = pa.schema({"part": number, "before": number, "doc_ids": numbers, "sizes": numbers, "frequencies": pa.binary(), "blocks": pa.list_(block)})

    def encode(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        encoder, part, before, size, doc_ids, packed = word_encoder(spec.value), 0, 0, 0, [], []
        for batch in batches:
            for start in range(0, batch.num_rows, TEXT_BLOCK):
                rows = batch.slice(start, TEXT_BLOCK)
                part = rows.column("part")[0].as_py()
                for i, ids in zip(rows.column("doc_id").to_pylist(), encoder.encode(rows.column("text").to_pylist())):
                    doc_ids.append(i)
                    packed.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= RUN_IDS:
                        yield pa.RecordBatch.from_pylist([encode_run(part, before, doc_ids, packed)], schema)
                        before, size, doc_ids, packed = before + size, 0, [], []
        if packed:
            yield pa.RecordBatch.from_pylist([encode_run(part, before, doc_ids, packed)], schema)

    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    ordered = rows.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    ordered.select(F.spark_partition_id().cast("long").alias("part"), "doc_id", "text").mapInArrow(encode, RUNS).write.parquet(folder)


def read_ids(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, ids)`` of every document in ``folder``: its packed ids, and the number of ids before it."""
    runs = spark.read.schema(RUNS).parquet(folder)
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, n: total + n)
    parts = runs.select("part", size.alias("n")).groupBy("part").agg(F.sum("n").alias("n"))
    earlier = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    # One row per task that wrote, so both this window and the table sent to every reader are small.
    parts = F.broadcast(parts.select("part", F.coalesce(earlier, F.lit(0)).alias("earlier")))

    def decode(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids, ends = decode_run(row)
                starts = ends - row["sizes"]
                packed = [ids[a:b].tobytes() for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(row["earlier"] + row["before"] + starts), pa.array(packed, pa.binary())], ["doc_id", "start", "ids"])

    return runs.join(parts, "part").mapInArrow(decode, "doc_id long, start long, ids binary")
