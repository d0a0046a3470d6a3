"""URL verdicts by address rules, and by link-graph propagation where no rule fits.

Trust flows along links from hosts that rules allow; distrust flows against
them, from blocked hosts to those that link there. Trust is personalised PageRank
over the host graph. Distrust is weighed by the share of a host's own links that
lead to distrusted hosts, so it does not fade where many link to the same one. A
host whose distrust is high and exceeds its trust is blocked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.session import materialize

LINK_HOST = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
DAMPING = 0.85
PASSES = 12
PASSES_PER_STAGE = 4
BLOCK_FROM = 0.05  # a third of what a blocked seed has by itself
Rule = tuple[str, str]  # verdict, address such as example.com/de/


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def with_address(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` and ``path`` of the url; both empty without a ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return pages.withColumns({"host": _lower(part(1)), "path": part(2)})


def matching_rule(rules: Sequence[Rule]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as (rule, verdict), or null."""
    fits = []
    for verdict, address in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        host, slash, path = address.partition("/")
        at = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        fits.append(F.when(at & F.col("path").startswith(slash + path),
                           F.struct(F.lit(address).alias("rule"), F.lit(verdict).alias("verdict"))))
    none = F.lit(None).cast("struct<rule:string,verdict:string>")
    return F.coalesce(*fits, none)


def host_links(pages: DataFrame, html: str = "html") -> DataFrame:
    """``(source, target, n)``: links from host to other host."""
    found = pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all(html, F.lit(LINK_HOST), F.lit(1))).alias("target"))
    found = found.withColumn("target", _lower(F.col("target"))).where("source != '' and source != target")
    return found.groupBy("source", "target").agg(F.count(F.lit(1)).alias("n"))


def propagate(seeds: DataFrame, links: DataFrame, passes: int = PASSES, own_links: bool = False) -> DataFrame:
    """``(host, trust, distrust)`` from ``seeds`` (kind, host, score), kind being
    trust or distrust. A seed without links keeps the share that does not travel.

    A host's distrust is split over all links to it or, with ``own_links``, passed
    to each host that links there by the share of that host's own links."""
    out_of, into = links.groupBy("source").agg(F.sum("n").alias("all")), links.groupBy("target").agg(F.sum("n").alias("all"))
    along = links.join(out_of, "source").select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), (F.col("n") / F.col("all")).alias("share"))
    against = (links.join(out_of, "source") if own_links else links.join(into, "target")).select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("to"), (F.col("n") / F.col("all")).alias("share"))
    flows = materialize(along.unionByName(against))
    start = materialize(seeds.select("kind", "host", (F.col("score") * (1 - DAMPING)).alias("score")))
    scores = start
    for i in range(1, passes + 1):
        moved = scores.join(flows, ["kind", "host"]).select("kind", F.col("to").alias("host"), (F.col("score") * F.col("share") * DAMPING).alias("score"))
        scores = start.unionByName(moved).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        if i % PASSES_PER_STAGE == 0:
            scores = materialize(scores)
    return scores.groupBy("host").agg(*[F.sum(F.when(F.col("kind") == k, F.col("score")).otherwise(0.0)).alias(k) for k in ("trust", "distrust")])


def judge_urls(pages: DataFrame, rules: Sequence[Rule], url: str = "url", html: str = "html", page_id: str = "page_id") -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every page.

    Hosts most of whose pages a rule allows seed trust, hosts most of whose
    pages a rule blocks seed distrust, and so do hosts without pages here that
    others link to and a rule blocks as a whole. Pages without a usable address have an
    empty host and path and are allowed, as are all hosts no distrust reaches.
    Missing html has no links. Repeated rows are judged alike; other columns are ignored.
    """
    read = with_address(pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html")))
    ruled = read.withColumn("fit", matching_rule(rules))
    hosts = ruled.where("host != ''").groupBy("host").agg(
        F.avg((F.coalesce(F.col("fit.verdict"), F.lit("")) == "allow").cast("int")).alias("trust"),
        F.avg((F.coalesce(F.col("fit.verdict"), F.lit("")) == "block").cast("int")).alias("distrust"))
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("share")) for k in ("trust", "distrust")])
    seeds = hosts.select("host", F.explode(kinds).alias("k")).where("k.share > 0.5").select("k.kind", "host", F.lit(1.0).alias("score"))
    links = materialize(host_links(read))
    unseen = links.select(F.col("target").alias("host")).distinct().join(hosts, "host", "left_anti").withColumn("path", F.lit("/"))
    blocked = unseen.where(matching_rule(rules)["verdict"] == "block").select(F.lit("distrust").alias("kind"), "host", F.lit(1.0).alias("score"))
    scores = propagate(seeds.unionByName(blocked), links, own_links=True)
    bad = materialize(scores.where((F.col("distrust") >= BLOCK_FROM) & (F.col("distrust") > F.col("trust"))).select("host", F.lit("block").alias("found")))
    return ruled.drop("html").join(bad, "host", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", "found", F.lit("allow")).alias("verdict"))
