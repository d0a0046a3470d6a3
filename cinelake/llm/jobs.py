"""Jobs that apply the operators to whole tables; each takes a session and the tables' folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm import bpe, decontaminate, language, passages, privacy, quality, resample, reshard, simhash, token_files, url_filter, whitening
from cinelake.session import new_run_folder, read_table

#: Address rules of the crawl: verdict, and host with the start of the path.
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
SHARDS = 8


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each crawled page may be used, by rule or by its host's place in the link graph."""
    return url_filter.judge_urls(read_table(spark, base, "pages"), URL_RULES)


def token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text they decode to."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    both = bpe.encode_and_decode(docs)
    return both.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of each document, how sure it is, and whether the document is kept."""
    judged = language.identify(read_table(spark, base, "documents"))
    return judged.select("row.doc_id", "language", "confidence", "kept")


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark items found inside documents, with the share of the item that was found."""
    found = decontaminate.find_leaks(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
    return found.select("doc_id", "item_id", "containment").distinct()


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality counts of each document and the verdict of its own and its host's rules."""
    return quality.judge_quality(read_table(spark, base, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failure_rate")


def balanced_shards(spark: SparkSession, base: str) -> DataFrame:
    """Documents moved from shards by source, which are uneven, to shards of equal bytes."""
    docs = read_table(spark, base, "documents").withColumn("old", F.pmod(F.xxhash64("source"), F.lit(SHARDS)))
    return reshard.reshard(docs, "old", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "old_shard")


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Places of personal data in each document, with counts by kind."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    names = F.array(*map(F.lit, privacy.KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    of_kind = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    base_only = F.filter("spans", lambda s: s["kind"] < privacy.KINDS.index("term"))
    return privacy.find_personal_data(docs).select(
        "row.doc_id", *[of_kind(k).alias(f"n_{name}") for k, name in enumerate(privacy.KINDS[:4])],
        F.sha2(listed(base_only), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def shared_passages(spark: SparkSession, base: str) -> DataFrame:
    """Passages of fifty words or more that repeat across documents."""
    return passages.repeated_passages(read_table(spark, base, "documents"))


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint of each document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(read_table(spark, base, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drawn_documents(spark: SparkSession, base: str) -> DataFrame:
    """A quarter of the documents, drawn by how much they resemble the benchmark's texts, ranked; the others without a rank."""
    return resample.resample(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding along the sixteen leading components, each with unit variance."""
    return whitening.whiten(read_table(spark, base, "embeddings"))


def stored_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Place, length and checksum of each document's token ids, read back from compressed token files."""
    folder = new_run_folder(spark, "tokens")
    token_files.write_tokens(read_table(spark, base, "documents"), folder)
    return token_files.read_ids(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
