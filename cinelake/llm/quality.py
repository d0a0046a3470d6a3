"""Quality rules for documents, and for the hosts that publish them.

A host's share of failing documents is shrunk towards the corpus with a beta
prior fitted to all hosts, so that one bad page does not condemn a small host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.arrays import BLANKS, ascii_words, let
from cinelake.session import materialize

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WORDS = 3
MAX_HOST_FAILURES = 0.5


def repeated_words(words: Column) -> Column:
    """Words inside runs of three that occur twice or more in the text. Runs are
    sorted by hash, so that equal ones stand side by side."""
    runs = lambda w: F.sort_array(F.transform(
        F.sequence(F.lit(0), F.size(w) - REPEAT_WORDS),
        lambda i: F.struct(F.xxhash64(*[F.get(w, i + k) for k in range(REPEAT_WORDS)]).alias("h"), i.alias("at"))))
    same = lambda s, x, i: F.coalesce(F.get(s, i)["h"] == x["h"], F.lit(False))
    places = lambda s: F.sort_array(F.transform(F.filter(s, lambda x, i: same(s, x, i - 1) | same(s, x, i + 1)), lambda x: x["at"]))
    covered = lambda p: F.aggregate(
        F.transform(p, lambda x, i: F.coalesce(F.least(F.get(p, i + 1) - x, F.lit(REPEAT_WORDS)), F.lit(REPEAT_WORDS))),
        F.lit(0).cast("long"), lambda total, n: total + n)
    return F.when(F.size(words) < REPEAT_WORDS, F.lit(0).cast("long")).otherwise(let(let(runs(words), places), covered))


def measures(text: Column) -> dict[str, Column]:
    """Counts over a whole text; all 0 for null."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, BLANKS, "") != "")
    return {
        "word_chars": F.length(F.translate(text, BLANKS, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "words": let(ascii_words(text), lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_words(w).alias("repeated"))),
    }


def host_failures(judged: DataFrame, host: str, failed: str) -> DataFrame:
    """``(host, failure_rate)``, shrunk with a beta prior fitted to the hosts.

    Rates of small hosts also differ by chance. That part of their spread is taken
    off first; if nothing is left, all hosts share one rate."""
    hosts = judged.groupBy(F.col(host).alias("host")).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(failed)).alias("bad"))
    rate = F.col("bad") / F.col("n")
    mean, observed, chance = hosts.agg(F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("n"))).first()
    mean, observed, chance = mean or 0.0, observed or 0.0, chance or 0.0
    single = mean * (1 - mean)  # variance of one document
    spread = (observed - single * chance) / (1 - chance) if chance < 1 else 0.0
    weight = min(1e6, max(1.0, single / spread - 1)) if spread > 0 else 1e6
    return hosts.select("host", ((F.col("bad") + mean * weight) / (F.col("n") + weight)).alias("failure_rate"))


def judge_quality(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """One row per document: its counts, ``base_failed``, its host's
    ``failure_rate`` and ``kept``.

    Null and empty texts have no words and fail. Rows without a host are judged
    as one host. Repeated rows count each; an empty table gives an empty result;
    other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(host).alias("host"), F.col(text).alias("text"))
    rows = rows.select("doc_id", "host", *[c.alias(n) for n, c in measures(F.col("text")).items()])
    rows = rows.select("doc_id", "host", F.col("words.n").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines", F.col("words.repeated").alias("n_repeat_words"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    rows = materialize(rows.withColumn("base_failed", failed))
    hosts = host_failures(rows, "host", "base_failed").withColumnRenamed("host", "_host")
    return (rows.join(hosts, F.col("host").eqNullSafe(F.col("_host"))).drop("_host")
            .withColumn("kept", ~F.col("base_failed") & (F.col("failure_rate") <= MAX_HOST_FAILURES)))
