"""Importance resampling: draw the documents that look most like a target corpus.

Words and pairs of words fall into a fixed number of buckets. How much more
frequent a bucket is in the target than in the documents gives its gain; a
document's weight is the mean gain of its features. Gumbel noise from the
document's id turns the highest scores into a random draw by weight.

The lowest score that is still drawn is found by quickselect over the whole
table: random rows serve as pivots, exact counts below, at and above each of them
tell between which two the wanted one lies, and the search goes on there. Only
the drawn rows are then sorted.
"""

from __future__ import annotations

import math
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.operators.numbering import number_rows
from cinelake.session import materialize

BUCKETS = 10_000
MIN_WORDS = 20
DRAWN_PERCENT = 25
SEED = 7
PIVOTS = 31
#: Bytes of words: digits, lower-case letters and all beyond ASCII; capitals become small, the rest parts words.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def feature_buckets(text: str | None) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every word and of every two words in a row."""
    words = (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()
    if not words:
        return 0, np.empty(0, dtype=np.uint32)
    ones = list(map(crc32, words))
    twos = map(crc32, [b" " + w for w in words[1:]], ones)  # a pair's checksum goes on from its first word's
    return len(words), np.fromiter(chain(ones, twos), np.uint32, 2 * len(words) - 1) % BUCKETS


def bucket_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Features per bucket over all texts; tasks add up their own."""
    def count(batches):
        counts = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for t in batch["text"]:
                counts += np.bincount(feature_buckets(t)[1], minlength=BUCKETS)
        held = np.flatnonzero(counts)
        yield pd.DataFrame({"bucket": held, "n": counts[held]})

    texts = docs.select(F.col(f"`{text}`").alias("text"))
    seen = texts.mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(BUCKETS, dtype=np.int64)
    counts[seen["bucket"]] = seen["n"]
    return counts


def bucket_gains(own: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target to its share in the documents."""
    total, wanted_total = float(own.sum()) + BUCKETS, float(wanted.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * total / ((s + 1) * wanted_total)))
                     for s, t in zip(own.tolist(), wanted.tolist())], dtype=np.int64)


def score_documents(docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = SEED) -> DataFrame:
    """``(doc_id, n_words, n_features, weight, score)`` of every row. A text without
    words has weight 0; a row without an id has no score."""
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(bucket_counts(docs, text), bucket_counts(target, text)))

    @F.pandas_udf("struct<n_words:long,n_features:long,weight:long>")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            n_words, buckets = feature_buckets(t)
            rows.append((n_words, len(buckets), int(gains.value[buckets].sum()) // max(1, len(buckets))))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"], dtype="int64")

    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("long")
    weighed = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), weigh.asNondeterministic()(F.col(f"`{text}`")).alias("w"))
    gumbel = F.floor(-1000 * F.log(-F.log((noise + 0.5) / 4294967296)))
    return weighed.select("doc_id", "w.*", (F.col("w.weight") + gumbel).alias("score"))


def key_at(rows: DataFrame, key: Column, place: int):
    """The ``place``-th smallest ``key`` (a struct without nulls), counted from 1 with repeats.

    Each round splits the rows that are still in question at some random pivots.
    It leaves about a sixteenth of them, so rounds grow with the logarithm of the
    rows; the driver sees pivots and counts only."""
    inside = rows.select(key.alias("key"))
    literal = lambda pivot: F.struct(*[F.lit(v).alias(n) for n, v in pivot.asDict().items()])
    for turn in range(1 << 30):
        drawn = inside.orderBy(F.xxhash64("key", F.lit(turn)), "key").limit(PIVOTS).collect()
        pivots = sorted({row.key for row in drawn})
        # Even places lie between pivots, odd ones are equal to a pivot.
        where = sum((F.when(F.col("key") > literal(p), 2).when(F.col("key") == literal(p), 1).otherwise(0) for p in pivots), F.lit(0))
        counts = dict(inside.groupBy(where).count().collect())
        for at in sorted(counts):
            if place <= counts[at]:
                break
            place -= counts[at]
        if at % 2:
            return pivots[at // 2]
        if at:
            inside = inside.where(F.col("key") > literal(pivots[at // 2 - 1]))
        if at // 2 < len(pivots):
            inside = inside.where(F.col("key") < literal(pivots[at // 2]))


def resample(docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text",
             percent: int = DRAWN_PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` for every document: the drawn
    ones ranked by score, the others with a null rank.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred are
    drawn, rounded down; equal scores go by the smaller id. Null and empty texts
    and rows without an id are never drawn, though their texts count as part of the
    corpus. Repeated rows each count and are ranked one after another. An empty
    table gives an empty result, an empty target weighs only how rare features
    are. Other columns are ignored.
    """
    scored = materialize(score_documents(docs, target, doc_id, text, seed))
    able = F.coalesce(F.col("score").isNotNull() & (F.col("n_words") >= min_words), F.lit(False))
    wanted = scored.where(able).count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    no_rank = F.lit(None).cast("long").alias("rank")
    if not wanted:
        return scored.select(*columns, no_rank)
    key = F.struct((-F.col("score")).alias("score"), F.col("doc_id").alias("doc_id"))
    last = key_at(scored.where(able), key, wanted)
    drawn = able & (key <= F.struct(F.lit(last.score).alias("score"), F.lit(last.doc_id).alias("doc_id")))
    ranked = number_rows(scored.where(drawn).select(*columns), [F.col("score").desc(), F.col("doc_id")], "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))  # repeats of the last one may exceed it
    return ranked.select(*columns, "rank").unionByName(scored.where(~drawn).select(*columns, no_rank))
