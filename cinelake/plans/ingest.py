"""Jobs over the stored web pages: extraction of crawl records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.operators import extract as X
from cinelake.session import read_table


def web_pages(spark: SparkSession, base: str) -> DataFrame:
    """The stored web page fetches table."""
    return read_table(spark, base, "web_pages")


def keep_fetched_pages(spark: SparkSession, base: str) -> DataFrame:
    """Stored fetches whose HTTP status is 200."""
    return X.keep_fetched_pages(web_pages(spark, base))


def extract_detail_fields(spark: SparkSession, base: str) -> DataFrame:
    """The crawl record fields of every good film detail page, `N/A` where an element is
    missing."""
    return X.extract_detail_fields(web_pages(spark, base))


def extract_labelled_facts(spark: SparkSession, base: str) -> DataFrame:
    """Status, original language, budget and revenue from every good detail page's facts
    section."""
    return X.extract_labelled_facts(web_pages(spark, base))


def strip_outer_chars(spark: SparkSession, base: str) -> DataFrame:
    """The release-date text of every good detail page, with the parentheses at its ends
    removed."""
    return X.strip_outer_chars(web_pages(spark, base))


def format_list_literal(spark: SparkSession, base: str) -> DataFrame:
    """Every good detail page's genres rendered as the crawler's list literal."""
    return X.format_list_literal(web_pages(spark, base))


def extract_listing_ids(spark: SparkSession, base: str) -> DataFrame:
    """The distinct film ids each good listing page links to, in order of first appearance."""
    return X.extract_listing_ids(web_pages(spark, base))


def join_listing_details(spark: SparkSession, base: str) -> DataFrame:
    """Each listed film paired with its latest good detail page."""
    return X.join_listing_details(web_pages(spark, base))


def add_crawl_provenance(spark: SparkSession, base: str) -> DataFrame:
    """Listing page, position and crawl time of every listed film with a good detail page."""
    return X.add_crawl_provenance(web_pages(spark, base))
