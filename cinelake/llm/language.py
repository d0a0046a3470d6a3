"""Language of documents by Bayesian fusion of evidence.

The text's byte trigrams, the language a document declares, its address's
country suffix and what its host usually publishes are independent pieces of
evidence; their log-likelihoods add up to a posterior over the languages and one
more class for all others.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.arrays import let
from cinelake.session import materialize

LANGUAGES = ("de", "en", "es", "fr")
OTHER = "other"
UNDETERMINED = ("", "mul", "und", "zxx")  # language tags that name no language
#: Country suffixes of addresses and the language they speak for.
SUFFIXES = {"at": "de", "de": "de", "es": "es", "fr": "fr", "mx": "es", "uk": "en", "us": "en"}
BUCKET_BITS = 16
SAMPLE_ROWS = 4000
BLOCK = 1 << 20
IS_SPOKEN = np.isin(np.arange(256), [ord(" "), *range(ord("a"), ord("z") + 1), *range(128, 256)])
FOREIGN_WEIGHT = 0.65  # where a foreign text is expected between a known language's own texts (0) and those of the next best (1)
TEXT_WEIGHT = 0.3  # trigrams overlap, so each tells less than if it stood alone
DECLARED_RIGHT = 0.9
SUFFIX_RIGHT = 0.7
PRIOR_ROWS = 20.0
MIN_CONFIDENCE = 0.5


def trigram_buckets(text: str | None):
    """Hash buckets of the byte trigrams of the lower-cased text, in blocks. Those with
    digits or ASCII signs are left out, as numbers, addresses and code tell no language."""
    data = np.frombuffer((text or "").lower().encode("utf-8", "replace"), dtype=np.uint8)
    for i in range(0, max(0, len(data) - 2), BLOCK):
        b = data[i:i + BLOCK + 2].astype(np.uint32)
        spoken = IS_SPOKEN[b]
        b = (b[:-2] << 16 | b[1:-1] << 8 | b[2:])[spoken[:-2] & spoken[1:-1] & spoken[2:]]
        yield (b * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)


def foreign_likelihood(counts: np.ndarray, logs: np.ndarray) -> float:
    """Log-likelihood of a trigram in a language without a model: between what the
    languages' own texts reach under their model and under the next best one."""
    seen = np.flatnonzero(counts.max(axis=0) > counts.min(axis=0))
    if len(seen) < 2:
        return -BUCKET_BITS * math.log(2)
    crossed = (counts / counts.sum(axis=0)).T[seen] @ logs[:, seen]
    own = crossed.diagonal().copy()
    np.fill_diagonal(crossed, -np.inf)
    return float(((1 - FOREIGN_WEIGHT) * own + FOREIGN_WEIGHT * crossed.max(axis=1)).mean())


def train(docs: DataFrame, text: str, label: str, languages=LANGUAGES, sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Log-likelihood of each trigram bucket under each language and
    ``OTHER``, less the mean over languages. Fitted on about ``sample_rows`` labelled texts, chosen by
    hash, copies counting once; only counts per bucket reach the driver."""
    labelled = docs.select(F.col(text).alias("text"), F.col(label).alias("label")).where(
        F.col("label").isin(*languages) & F.col("text").isNotNull()).withColumn("key", F.xxhash64("text"))
    share = min(1.0, sample_rows / max(1, labelled.select("key", "label").distinct().count()))
    sample = labelled.where(F.pmod("key", F.lit(1 << 30)) < int(share * (1 << 30))).dropDuplicates(["key", "label"])

    def count(batches):
        counts = np.zeros((len(languages), 1 << BUCKET_BITS), dtype=np.int64)
        for batch in batches:
            for t, l in zip(batch["text"], batch["label"]):
                for buckets in trigram_buckets(t):
                    counts[languages.index(l)] += np.bincount(buckets, minlength=1 << BUCKET_BITS)
        lang, bucket = np.nonzero(counts)
        yield pd.DataFrame({"lang": lang, "bucket": bucket, "n": counts[lang, bucket]})

    seen = sample.mapInPandas(count, "lang int, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full((1 << BUCKET_BITS, len(languages)), 0.5)
    counts[seen["bucket"], seen["lang"]] += seen["n"]
    logs = np.log(counts / counts.sum(axis=0))
    other = np.full((len(logs), 1), foreign_likelihood(counts, logs))
    return (np.hstack([logs, other]) - logs.mean(axis=1, keepdims=True)).astype(np.float32)


def text_evidence(model, text: Column, languages=LANGUAGES) -> Column:
    """Log-likelihood of the whole text under each language."""
    @F.pandas_udf("array<double>")
    def score(texts: pd.Series) -> pd.Series:
        table, out = model.value, []
        for t in texts:
            total = np.zeros(len(languages))
            for buckets in trigram_buckets(t):
                total += table[buckets].sum(axis=0, dtype=np.float64)
            out.append(TEXT_WEIGHT * total)
        return pd.Series(out, dtype=object)

    return score(text)


def agreement(said: Column, languages, right: float) -> Column:
    """Log-likelihood of what was said under each language; none if it names no known one."""
    wrong = (1 - right) / max(1, len(languages) - 1)
    every = F.array(*map(F.lit, languages))
    told = lambda s: F.transform(every, lambda l: F.when(s == l, math.log(right)).when(F.array_contains(every, s), math.log(wrong)).otherwise(0.0))
    return let(said, told)


def best(scores: Column, languages) -> Column:
    """The language of the highest score; of equal ones the first in ``languages``."""
    return F.element_at(F.array(*map(F.lit, languages)), F.array_position(scores, F.array_max(scores)).cast("int"))


def host_priors(docs: DataFrame, host: Column, language: Column, languages=LANGUAGES) -> DataFrame:
    """``(host, prior)``: log share of each language per host. A host's counts
    are smoothed towards its parent domain, and these towards the whole corpus."""
    def counts():
        return [F.sum(F.col(f"n{i}")).alias(f"n{i}") for i in range(len(languages))]

    hosts = docs.select(host.alias("host"), language.alias("l")).groupBy("host").agg(
        *[F.count_if(F.col("l") == l).alias(f"n{i}") for i, l in enumerate(languages)])
    hosts = materialize(hosts).withColumn("parent", F.regexp_replace("host", r"^[^.]*\.?", ""))
    whole = [x or 0 for x in hosts.agg(*counts()).first()]  # one count per language
    shares = [(n + 1) / (sum(whole) + len(whole)) for n in whole]
    parents = hosts.groupBy("parent").agg(*counts())

    def smoothed(above):
        total = sum(F.col(f"n{i}") for i in range(len(languages)))
        return [(F.col(f"n{i}") + PRIOR_ROWS * above[i]) / (total + PRIOR_ROWS) for i in range(len(languages))]

    parents = parents.select(F.col("parent").alias("up"), *[s.alias(f"s{i}") for i, s in enumerate(smoothed([F.lit(s) for s in shares]))])
    both = hosts.join(parents, F.col("parent").eqNullSafe(F.col("up")))
    return both.select("host", F.array(*[F.log(s) for s in smoothed([F.col(f"s{i}") for i in range(len(languages))])]).alias("prior"))


def identify(docs: DataFrame, text: str = "text", declared: str = "lang", address: str = "source",
             languages=LANGUAGES, model: np.ndarray | None = None) -> DataFrame:
    """All columns of ``docs`` under ``row``, with ``language``, ``confidence``
    and ``kept``.

    ``declared`` is a markup or metadata language tag such as ``de-AT``,
    ``address`` a host name. Missing evidence counts for nothing. A text without
    letters (null and empty ones too) has no language: null, confidence 0, not
    kept. One in a language that is not among ``languages`` is ``other`` and not kept
    either. The rest are kept if the best language reaches ``MIN_CONFIDENCE``.
    Repeated rows and extra columns pass through; an empty table stays empty.
    """
    tag = F.lower(F.substring_index(F.substring_index(F.col(f"row.{declared}"), "-", 1), "_", 1))
    said = F.when(tag.isin(*languages), tag).when(~tag.isin(*UNDETERMINED), OTHER)
    host = F.lower(F.col(f"row.{address}"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    if model is None:
        model = train(rows.select(F.col(f"row.{text}").alias("text"), tag.alias("tag")), "text", "tag", languages)
    languages = (*languages, OTHER)
    sent = docs.sparkSession.sparkContext.broadcast(model)  # fixed size: 2^16 buckets per language
    heard = rows.select("row", text_evidence(sent, F.col(f"row.{text}"), languages).alias("heard"))
    spoken = F.col(f"row.{text}").rlike(r"\p{L}")
    # Written first, so that texts are shuffled to join them only where the hosts are too many to send.
    priors = materialize(host_priors(heard.where(spoken), host, best(F.col("heard"), languages), languages))
    suffix = F.element_at(F.create_map(*[F.lit(x) for kv in SUFFIXES.items() for x in kv]), F.substring_index(host, ".", -1))
    parts = [F.col("heard"), agreement(said, languages, DECLARED_RIGHT),
             agreement(F.when(host.contains("."), suffix), languages, SUFFIX_RIGHT), F.col("prior")]
    both = heard.join(priors, host.eqNullSafe(F.col("host")), "left")
    scored = both.select("row", F.array(*[sum(F.coalesce(p[i], F.lit(0.0)) for p in parts) for i in range(len(languages))]).alias("scores"))
    top = F.array_max("scores")
    weight = F.aggregate("scores", F.lit(0.0), lambda total, s: total + F.exp(s - top))
    judged = scored.select("row", F.when(spoken, best(F.col("scores"), languages)).alias("language"),
                           F.when(spoken, 1 / weight).otherwise(0.0).alias("confidence"))
    known = F.col("language").isNotNull() & (F.col("language") != OTHER)
    return judged.withColumn("kept", known & (F.col("confidence") >= MIN_CONFIDENCE))
