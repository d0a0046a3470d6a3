"""Crawl records from stored web pages: listing ids, detail fields and provenance.

Pages are filtered and de-duplicated before parsing, so each chosen page is
parsed once; joins between listings and details are equi-joins on the film id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake import functions as CF
from cinelake.operators.pages import labelled_facts, parse_page, py_strip
from cinelake.session import spread

DETAIL_URL = r"/movie/([0-9]+)$"
LISTING_MARK = "/movie?page="
LISTING_URL_END = r"/movie\?page=([0-9]+)$"
MISSING = "N/A"
FACT_NAMES = ["status", "language", "budget", "revenue"]


def keep_fetched_pages(pages: DataFrame) -> DataFrame:
    """Fetches with HTTP status exactly 200."""
    return pages.where(F.col("status_code") == 200)


def detail_pages(pages: DataFrame) -> DataFrame:
    """Good fetches of film detail urls (`.../movie/<digits>`), with the film id."""
    fid = F.regexp_extract("url", DETAIL_URL, 1).try_cast("long")
    return (keep_fetched_pages(pages).where(F.col("url").rlike(DETAIL_URL))
            .withColumn("id", fid))


def latest_by(df: DataFrame, key: str | list[str], cols: list[str]) -> DataFrame:
    """One row per key: the latest fetched_at, then the greatest page_id."""
    keys = [key] if isinstance(key, str) else key
    packed = F.struct("fetched_at", "page_id", *[c for c in cols if c not in ("fetched_at", "page_id")])
    return (df.groupBy(*keys).agg(F.max(packed).alias("_l"))
            .select(*keys, *[F.col("_l").getField(c).alias(c) for c in cols]))


def with_parsed(df: DataFrame) -> DataFrame:
    """Add the parsed page struct `p` (drops `html`); parsing is spread over all cores."""
    return spread(df).withColumn("p", parse_page(F.col("html"))).drop("html")


def detail_record(p: Column) -> list[Column]:
    """The crawler's thirteen-field record (less id) from a parsed page, `N/A` defaults."""
    facts = labelled_facts(p["facts"])
    return [
        F.coalesce(p["h2"], F.lit(MISSING)).alias("name"),
        F.coalesce(CF.strip_outer_chars(p["release"]), F.lit(MISSING)).alias("release_year"),
        F.coalesce(p["genres"], F.array(F.lit(MISSING))).alias("genre"),
        F.coalesce(p["runtime"], F.lit(MISSING)).alias("runtime"),
        F.coalesce(p["score"], F.lit(MISSING)).alias("score"),
        F.coalesce(p["director"], F.lit(MISSING)).alias("director"),
        *[F.coalesce(f, F.lit(MISSING)).alias(n) for f, n in zip(facts, FACT_NAMES)],
        F.coalesce(p["image"], F.lit(MISSING)).alias("image"),
        F.coalesce(p["overview"], F.lit(MISSING)).alias("overview"),
    ]


RECORD_TEXT = ["name", "release_year", "genre", "runtime", "score", "director", "status",
               "language", "budget", "revenue", "image", "overview"]


def extract_detail_fields(pages: DataFrame) -> DataFrame:
    parsed = with_parsed(detail_pages(pages).select("page_id", "id", "html"))
    return parsed.select("page_id", "id", *detail_record(F.col("p")))


def extract_labelled_facts(pages: DataFrame) -> DataFrame:
    parsed = with_parsed(detail_pages(pages).select("page_id", "html"))
    facts = labelled_facts(F.col("p.facts"))
    return parsed.select("page_id", *[F.coalesce(f, F.lit(MISSING)).alias(n) for f, n in
                                      zip(facts, FACT_NAMES)])


def strip_outer_chars(pages: DataFrame) -> DataFrame:
    """Release-date text of detail pages, white space stripped, then `(`/`)` from both ends."""
    parsed = with_parsed(detail_pages(pages).select("page_id", "html"))
    raw = py_strip(F.col("p.release_raw"))
    return (parsed.where(F.col("p.release_raw").isNotNull())
            .select("page_id", raw.alias("raw"), CF.strip_outer_chars(raw).alias("stripped")))


def format_list_literal(pages: DataFrame) -> DataFrame:
    fields = extract_detail_fields(pages)
    return fields.select("page_id", CF.format_list_literal("genre").alias("genre_text"))


def listing_ids(listings: DataFrame) -> DataFrame:
    """(page_id, film_id, position) of every parsed listing page given: distinct
    ids of anchor hrefs `/movie/<digits>`, numbered by first appearance."""
    links = listings.select("page_id", F.posexplode("anchors").alias("pos", "href"))
    ids = (links.select("page_id", "pos", F.regexp_extract("href", r"/movie/([0-9]+)", 1).alias("d"))
           .where(F.col("d") != "").select("page_id", "pos", F.col("d").try_cast("long").alias("film_id"))
           .where(F.col("film_id").isNotNull()))
    first = ids.groupBy("page_id", "film_id").agg(F.min("pos").alias("first_pos"))
    # One listing page holds a bounded number of links: the window sorts one page's ids.
    on_page = Window.partitionBy("page_id").orderBy("first_pos")
    return first.select("page_id", "film_id", F.row_number().over(on_page).cast("int").alias("position"))


def listing_pages(pages: DataFrame, url_pattern: str | None = None) -> DataFrame:
    """Good fetches of listing urls, parsed in the scan stage to their anchors.

    By default a listing url contains `/movie?page=`; ``url_pattern`` (a regex
    whose group 1 is the page number) narrows that. Raw HTML is dropped here,
    so later de-duplication and joins move only the links.
    """
    good = keep_fetched_pages(pages)
    if url_pattern:
        good = good.where(F.col("url").rlike(url_pattern)).withColumn(
            "page_no", F.regexp_extract("url", url_pattern, 1).try_cast("long"))
    else:
        good = good.where(F.col("url").contains(LISTING_MARK)).withColumn(
            "page_no", F.regexp_extract("url", r"page=([0-9]+)", 1).try_cast("long"))
    parsed = with_parsed(good.select("page_id", "url", "fetched_at", "page_no", "html"))
    return parsed.select("page_id", "url", "fetched_at", "page_no", F.col("p.anchors").alias("anchors"))


def extract_listing_ids(pages: DataFrame) -> DataFrame:
    listings = listing_pages(pages)
    ids = listing_ids(listings)
    return ids.join(listings.select("page_id", "page_no"), "page_id").select(
        "page_id", "page_no", "position", "film_id")


def latest_details(pages: DataFrame, cols: list[str], parse: bool = False) -> DataFrame:
    """Latest good fetch of each film's detail url; with ``parse`` the page is
    parsed in the scan stage and carried as the struct `p` instead of HTML."""
    details = detail_pages(pages)
    if parse:
        details = with_parsed(details.select("page_id", "id", "fetched_at", "html"))
    return latest_by(details, "id", cols)


def join_listing_details(pages: DataFrame) -> DataFrame:
    listed = extract_listing_ids(pages)
    details = latest_details(pages, ["page_id", "fetched_at"])
    return listed.join(details.select(F.col("id").alias("film_id"), F.col("page_id").alias("detail_page_id")),
                       "film_id").select(F.col("page_id").alias("listing_page_id"), "film_id", "detail_page_id")


def _latest_listing_ids(listings: DataFrame) -> DataFrame:
    latest = latest_by(listings, "url", ["page_id", "fetched_at", "page_no", "anchors"])
    return listing_ids(latest).join(latest.select("page_id", "page_no"), "page_id")


def add_crawl_provenance(pages: DataFrame) -> DataFrame:
    """Listing page, 1-based position and crawl time of every film with a good detail fetch."""
    ids = _latest_listing_ids(listing_pages(pages))
    details = latest_details(pages, ["page_id", "fetched_at"])
    return ids.join(details.select(F.col("id").alias("film_id"), "fetched_at"), "film_id").select(
        F.col("page_no").alias("page"), F.col("position").alias("index"), "film_id",
        CF.stamp(F.col("fetched_at"), "second").alias("time_craw"))


def crawl_records(pages: DataFrame) -> DataFrame:
    """Daily crawl from stored pages: one record per (listing page N, listed film)
    whose detail page has a good fetch, with its detail fields and provenance.
    The latest fetch of each listing url and of each detail url counts."""
    ids = _latest_listing_ids(listing_pages(pages, LISTING_URL_END)).withColumn(
        "page_no", F.col("page_no").try_cast("int"))
    details = latest_details(pages, ["page_id", "fetched_at", "p"], parse=True)
    chosen = ids.join(details.select(F.col("id").alias("film_id"), "fetched_at", "p"), "film_id")
    return chosen.select(
        F.col("page_no").alias("page"), F.col("position").alias("index"),
        F.col("film_id").alias("id"), *detail_record(F.col("p")),
        CF.stamp(F.col("fetched_at"), "second").alias("time_craw"))


def notebook_rows(pages: DataFrame) -> DataFrame:
    """The exploratory notebook's ten-column table from good detail pages.

    Texts are unstripped unless noted; facts match by prefix; an unmatched
    label gives null, never another page's value.
    """
    parsed = with_parsed(detail_pages(pages).select("page_id", "html"))
    p = F.col("p")
    facts = labelled_facts(p["facts"], prefix=True)
    return parsed.select(
        "page_id",
        p["title_anchor"].alias("film_name"),
        CF.strip_outer_chars(p["release_date_tag"]).alias("released_year"),
        F.when(p["genres_raw"].isNotNull(), CF.format_list_literal(p["genres_raw"])).alias("genre"),
        F.coalesce(p["director_raw"], F.lit(" -")).alias("director"),
        F.coalesce(py_strip(p["runtime_raw"]), F.lit(" -")).alias("runtime"),
        p["score"].alias("score"),
        *[f.alias(n) for f, n in zip(facts, FACT_NAMES)],
    )
