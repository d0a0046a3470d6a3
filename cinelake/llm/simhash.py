"""Near-duplicate documents by SimHash, compared exactly tile by tile.

Distinct fingerprints are dealt into tiles by the population counts of their
two halves. Fingerprints within the radius differ by no more than the radius in
these counts, so all other tile pairs are skipped; the rest are compared in
full with exclusive-or and bit counts. A tile pair returns a spanning forest of
its links, never all of them, which keeps groups of copies linear.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.components import connected_components
from cinelake.session import materialize

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
TILE_ROWS = 4096
ROWS_AT_ONCE = 64
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, words_each: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint, signed; 0 for a text without words. Words are
    parted by ASCII white space, A-Z in lower case, shingles counted with repeats."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(words_each))) if len(words) >= words_each else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[i:i + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def add_fingerprints(docs: DataFrame, text: str = "text", into: str = "fingerprint",
                     words_each: int = SHINGLE_WORDS) -> DataFrame:
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words_each) for t in texts], dtype="int64")

    return docs.withColumn(into, fingerprints(F.col(text)))


def forest(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what lies within the radius between two tiles: each
    linked fingerprint with one member of its group."""
    every = np.concatenate([left, right])
    label, linked = np.arange(len(every)), np.zeros(len(every), dtype=bool)
    for i in range(0, len(left), ROWS_AT_ONCE):
        near = np.bitwise_count(left[i:i + ROWS_AT_ONCE, None] ^ right[None, :]) <= radius
        for row in np.flatnonzero(near.any(axis=1)):
            group = np.append(np.flatnonzero(near[row]) + len(left), i + row)
            linked[group] = True
            labels = np.unique(label[group])
            if len(labels) > 1:
                label[np.isin(label, labels)] = labels[0]
    return every[linked], every[label[linked]]


def near_links(prints: DataFrame, column: str = "fingerprint", radius: int = RADIUS) -> DataFrame:
    """``(a, b)`` links between distinct fingerprints that connect all that lie
    within ``radius`` bits of each other."""
    low, high = F.col(column).bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(column, 32)
    classed = prints.select(F.col(column).alias("_f"), F.bit_count(high).alias("_h"), F.bit_count(low).alias("_l"))
    # At most 33 x 33 classes, whatever the input: the bound of this broadcast.
    parts = classed.groupBy("_h", "_l").agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).alias("_parts"))
    tiles = (classed.join(F.broadcast(parts), ["_h", "_l"])
             .withColumn("_part", F.pmod(F.xxhash64("_f"), "_parts"))
             .groupBy("_h", "_l", "_part").agg(F.collect_list("_f").alias("_fs")))
    tiles = materialize(tiles)
    ahead = [(h, l) for h in range(radius + 1) for l in range(-radius, radius + 1)
             if h + abs(l) <= radius and (h, l) >= (0, 0)]
    steps = F.array(*[F.struct(F.lit(h).alias("h"), F.lit(l).alias("l")) for h, l in ahead])
    left = tiles.select(F.explode(steps).alias("_s"), "*").select(
        (F.col("_h") + F.col("_s.h")).alias("_h"), (F.col("_l") + F.col("_s.l")).alias("_l"),
        ((F.col("_s.h") == 0) & (F.col("_s.l") == 0)).alias("_same"), F.col("_part").alias("_p"),
        F.col("_fs").alias("left"))
    pairs = left.join(tiles, ["_h", "_l"]).where("not _same or _p <= _part")
    spread = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = pairs.repartition(spread, "_h", "_l", "_p", "_part").select("left", F.col("_fs").alias("right"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"]):
                a, b = forest(np.asarray(left, dtype=np.int64).view(np.uint64),
                              np.asarray(right, dtype=np.int64).view(np.uint64), radius)
                a, b = a.view(np.int64), b.view(np.int64)
                yield pd.DataFrame({"a": a[a != b], "b": b[a != b]})

    return pairs.mapInPandas(compare, "a long, b long")


def add_roots(prints: DataFrame, radius: int) -> DataFrame:
    """Add ``root``, the smallest fingerprint of each one's group, to rows of distinct fingerprints."""
    roots = connected_components(near_links(prints, radius=radius))
    named = prints.join(roots.select(F.col("node").alias("fingerprint"), "root"), "fingerprint", "left")
    return named.withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    words_each: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row: the smallest id
    that can be reached over fingerprints at most ``radius`` bits apart.

    Null and blank texts share fingerprint 0. Rows that repeat an id are kept; a
    null id takes part but never names a component (null if all are null). An
    empty table gives an empty result; other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    rows = materialize(add_fingerprints(rows, words_each=words_each).select("doc_id", "fingerprint"))
    named = add_roots(materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))), radius)
    first = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (rows.join(named.join(first, "root").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def keep_one_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  words_each: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row of each group of near-duplicates: that of the smallest id.

    Texts that share an id are told apart, and repeated rows count as copies. A
    row without an id stays only where no row of its group has one.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    own_id, own_text = F.col(f"row.`{doc_id}`"), F.col(f"row.`{text}`")
    rows = rows.withColumns({"key": F.xxhash64(own_id, own_text), "check": F.hash(own_text, own_id)})
    prints = add_fingerprints(rows.select(own_id.alias("doc_id"), own_text.alias("text"), "key", "check"), words_each=words_each)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key", "check")
    best = materialize(prints.groupBy("fingerprint").agg(F.min(order).alias("best")))
    chosen = materialize(add_roots(best, radius).groupBy("root").agg(F.min("best").alias("best")).select("best.key", "best.check"))
    # The join and the removal of repeated rows share one shuffle by key.
    return rows.join(chosen, ["key", "check"], "left_semi").dropDuplicates(["key", "check"]).select("row.*")
