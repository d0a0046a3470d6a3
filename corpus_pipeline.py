"""From crawled documents to tokens: each stage is written and read again as the next one's input.

    run(spark, tables_folder)

Stages drop documents without a recognised language, near-duplicates and
documents that contain benchmark items, then redact personal data and encode
what is left.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm import bpe, decontaminate, language, privacy, simhash
from cinelake.session import new_run_folder, read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents with a recognised language, which replaces the declared one."""
    kept = language.identify(docs).where("kept")
    return kept.select(*[(F.col("language") if c == "lang" else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.drop_leaks(docs, read_table(spark, base, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents with personal data replaced by its kind; n_chars follows the new text."""
    return privacy.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Packed token ids of each document, with their number and whether they decode to the text."""
    both = bpe.encode_and_decode(docs)
    return both.select("doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                       "token_ids", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_folder(spark, "corpus")
    for name, stage in STAGES:
        path = posixpath.join(folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
