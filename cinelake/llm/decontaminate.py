"""Benchmark items inside training documents, by MinHash containment search.

Items are partitioned by size; an item's sketch holds its smallest shingle
hashes, as many as its size class may miss at the wanted containment, plus one.
A document that contains the item therefore holds at least one hash of the
sketch, however long it is, so no match is lost. Each hit is then verified on
the shingles themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.arrays import plain_words, shingles
from cinelake.session import materialize

SHINGLE_WORDS = 5
CONTAINMENT = 0.8


def _row_key(*columns: str):
    return F.xxhash64(*columns)


def sketches(items: DataFrame, containment: float) -> DataFrame:
    """``(item_key, hash)`` for items with ``hashes``, their distinct shingle hashes."""
    largest = F.pow(F.lit(2), F.ceil(F.log2(F.size("hashes"))))  # of the item's size class
    kept = F.floor(largest * F.lit(round(1 - containment, 6)) + 1e-6).cast("int") + 1
    return items.select("item_key", F.explode(F.slice(F.sort_array("hashes"), F.lit(1), kept)).alias("hash"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text", size: int = SHINGLE_WORDS,
               containment: float = CONTAINMENT) -> DataFrame:
    """``(doc_id, text_key, item_id, containment)``: documents that hold at least
    ``containment`` of an item's distinct shingles of ``size`` words.

    Case and punctuation do not count. Null texts and items of fewer words than a
    shingle match nothing. Rows that repeat an id are told apart by text; equal
    rows give one result. Empty tables give an empty result; other columns are ignored.
    """
    hashed, spelled = F.xxhash64, lambda *w: F.concat_ws(" ", *w)
    items = benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("item_text")).distinct()
    items = items.select("item_id", _row_key("item_id", "item_text").alias("item_key"), plain_words(F.col("item_text")).alias("words"))
    items = materialize(items.select(
        "item_id", "item_key", F.array_distinct(shingles(F.col("words"), size, hashed)).alias("hashes"),
        F.array_distinct(shingles(F.col("words"), size, spelled)).alias("shingles")).where(F.size("hashes") > 0))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where("text is not null")
    rows = rows.withColumn("text_key", _row_key("text"))
    probes = rows.select("doc_id", "text_key", F.explode(shingles(plain_words(F.col("text")), size, hashed)).alias("hash"))
    hits = materialize(probes.join(materialize(sketches(items, containment)), "hash").select("doc_id", "text_key", "item_key").distinct())
    found = (rows.alias("r").join(hits.alias("h"), F.expr("r.text_key = h.text_key and r.doc_id <=> h.doc_id"))
             .select("r.doc_id", "r.text_key", "item_key", shingles(plain_words(F.col("text")), size, spelled).alias("there"))
             .join(items, "item_key"))
    share = F.size(F.array_intersect("shingles", "there")) / F.size("shingles")
    return (found.select("doc_id", "text_key", "item_id", share.alias("containment"))
            .where(F.col("containment") >= containment).distinct())


def drop_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = materialize(find_leaks(docs, benchmark, doc_id, text).select("doc_id", "text_key").distinct()).alias("l")
    return docs.alias("d").join(leaks, _row_key(f"d.{text}").eqNullSafe(F.col("l.text_key")) & F.col(f"d.{doc_id}").eqNullSafe(F.col("l.doc_id")), "left_anti")
