"""Films across tables, against rows written by hand."""

import datetime as dt
import posixpath

from pyspark.sql import functions as F

from cinelake.operators import matching
from cinelake.plans import tracing
from cinelake.session import new_run_folder, read_table
from cinelake.sources import compaction

DAY = dt.date(2025, 5, 1)


def test_films_are_traced_through_all_tables(spark):
    site = "https://films.test/movie"
    pages = spark.createDataFrame([
        (1, f"{site}?page=1", 200, '<a href="/movie/1-a">a</a><a href="/movie/2">b</a><a href="/movie/2">b</a>'),
        (2, f"{site}?page=2", 503, '<a href="/movie/9">never read</a>'),
        (3, f"{site}/1", 200, "<h2>A</h2>"), (4, f"{site}/1", 429, ""), (5, f"{site}/3", 404, ""), (6, f"{site}/3", 503, None),
    ], "page_id long, url string, status_code int, html string").withColumn("fetched_at", F.lit(dt.datetime(2025, 5, 1)))
    lake = spark.createDataFrame([(1,), (1,), (4,), (None,)], "id long")
    movies = spark.createDataFrame([(1,), (4,), (5,)], "movie_id long")
    directors = spark.createDataFrame([(1,), (1,), (4,), (8,)], "movie_id long")
    genres = spark.createDataFrame([(1,), (5,), (8,), (None,)], "movie_id long")
    got = {tuple(r) for r in matching.trace_films(pages, lake, movies, directors, genres).collect()}
    assert got == {
        (1, True, True, 1, True, True, True), (2, True, False, 0, False, False, False), (3, False, False, 2, False, False, False),
        (4, False, False, 0, True, True, False), (5, False, False, 0, False, True, False)}


def test_rows_are_linked_by_title_year_and_director(spark):
    lake = spark.createDataFrame([
        (1, "Amélie (2001)", "Jeunet"), (1, "Amélie (2001)", "Jeunet"), (1, "Amelie (2001)", None),
        (2, "Twin(1999)", "Ann"), (3, "Twin(1999)", "Bob"), (4, "Twin(1999)", " -"), (5, "No year", "Ann"), (None, "Twin(1999)", "Ann"),
    ], "id long, name string, director string")
    asked = {
        (" AMÉLIE ", "2001", "jeunet"): (1, 1), ("amelie", "2001", None): (1, 1), ("Amélie", "2001", "Other"): (None, 0),
        ("Amélie", "2002", None): (None, 0), ("Twin", "1999", None): (None, 3), ("Twin", "1999", "N/A"): (None, 3),
        ("Twin", "1999", "ANN"): (None, 2), ("Twin", "1999", "Cid"): (4, 1), ("-", "1999", None): (None, 0), ("Twin", None, None): (None, 0),
    }
    rows = spark.createDataFrame([*asked, *asked], "film_name string, released_year string, director string")
    got = matching.link_films(rows, lake).collect()
    assert len(got) == 2 * len(asked) and {tuple(r)[:3]: (r.movie_id, r.candidates) for r in got} == asked


def test_compaction_keeps_every_document_once(spark, sf001):
    lake = read_table(spark, sf001, "lake_docs")
    got = tracing.compact_lake(spark, sf001).collect()
    assert sum(r.copies for r in got) == lake.where("id is not null").count()
    key = lambda r, m: (r.id, r.name, r.score, r.overview, m.page, m["index"], m.time_craw)
    assert len(got) == len(set(got)) and {key(r, r) for r in got} == {key(r, r.metadata) for r in lake.where("id is not null").collect()}


def test_copies_merge_and_rows_without_id_are_set_aside(spark, sf001):
    schema = read_table(spark, sf001, "lake_docs").schema

    def doc(path, film, day, crawled):
        values = dict.fromkeys(schema.names) | {"path": path, "ingest_date": day, "batch": 1, "id": film, "metadata": (1, 2, crawled)}
        return tuple(values[c] for c in schema.names)

    later = DAY + dt.timedelta(days=3)
    lake = spark.createDataFrame([doc("a", 1, later, "2025-04-30 23:59:59"), doc("b", 1, DAY, "2025-04-30 23:59:59"),
                                  doc("c", 1, DAY, "yesterday"), doc("d", None, DAY, None)], schema)
    folder = new_run_folder(spark, "compact-test")
    got = compaction.compact(lake, posixpath.join(folder, "a"), posixpath.join(folder, "b"))
    assert {(r.crawl_date, r.id, r.time_craw, r.first_landed, r.last_landed, r.copies) for r in got.collect()} == {
        (dt.date(2025, 4, 30), 1, "2025-04-30 23:59:59", DAY, later, 2), (None, 1, "yesterday", DAY, DAY, 1)}
    assert [r.path for r in spark.read.parquet(posixpath.join(folder, "b")).collect()] == ["d"]
