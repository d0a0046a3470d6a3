"""Keeping loaded films up to date: new facts from the lake, and films the site removed.

Each table is replaced in one step (`Warehouse.replace`), and what a run has to
change is found by comparing tables, so a run stopped between two tables and
repeated ends like one full run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions import null_if_sentinel
from cinelake.operators import clean as C
from cinelake.operators import model as M
from cinelake.schemas import CLEAN_COLUMNS, FILLED_TEXT, MOVIE_COLUMNS
from cinelake.session import materialize
from cinelake.sources.warehouse import Warehouse
from cinelake.streaming import events as E

NUMBERS = ("runtime_h", "score", "budget", "revenue")
NEAR = 1e-6
UPDATE_LOG = "update_log"


def newest_facts(lake: DataFrame) -> DataFrame:
    """Per film the newest document's parsed fields under warehouse names; unknown values are null."""
    parsed = C.parse_fields(C.null_sentinels(C.latest_per_key(lake))).select(*CLEAN_COLUMNS)
    known = parsed.withColumns({c: null_if_sentinel(c, ["N/A"]) for c in FILLED_TEXT})
    return known.withColumnsRenamed({"id": "movie_id", "budget_usd": "budget", "revenue_usd": "revenue"})


def differs(column: str, new: Column, old: Column) -> Column:
    """Whether a known new value changes the stored one."""
    same = F.coalesce(F.abs(new - old) < NEAR, F.lit(False)) if column in NUMBERS else new.eqNullSafe(old)
    return new.isNotNull() & ~same


def refreshed_movies(movies: DataFrame, facts: DataFrame) -> DataFrame:
    """All rows of ``movies`` with the facts that differ, and ``changed``."""
    both = movies.alias("m").join(facts.alias("f"), "movie_id", "left")
    columns = MOVIE_COLUMNS[1:]
    new = {c: differs(c, F.col(f"f.{c}"), F.col(f"m.{c}")) for c in columns}
    changed = F.lit(False)
    for each in new.values():
        changed = changed | each
    return both.select("movie_id", *[F.when(new[c], F.col(f"f.{c}")).otherwise(F.col(f"m.{c}")).alias(c) for c in columns], changed.alias("changed"))


def changed_children(rows: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """Ids of the films in ``wanted`` whose rows in a child table are others, in whatever order."""
    def per_film(table: DataFrame, name: str) -> DataFrame:
        counts = table.groupBy("movie_id", column).agg(F.count(F.lit(1)).alias("n"))
        return counts.groupBy("movie_id").agg(F.sort_array(F.collect_list(F.struct(column, "n"))).alias(name))

    both = per_film(wanted, "new").join(per_film(rows, "old"), "movie_id", "left")
    return both.where(~F.col("new").eqNullSafe(F.col("old"))).select("movie_id")


def refresh_warehouse(wh: Warehouse, lake: DataFrame, topic: str | None = None, kafka: dict | None = None) -> DataFrame:
    """Bring loaded films up to date with their newest lake document and announce
    it by one ``update_warehouse`` event; returns the changed films' rows.

    A known value replaces the stored one, a known director or genre list the
    film's rows in that child table. Unknown values change nothing. The log of
    updates tells a repeated run that a stopped one has not announced its changes yet.
    """
    wh.ensure_tables({UPDATE_LOG: "at TIMESTAMP_NTZ, step STRING"})
    loaded = wh.existing_keys()
    facts = materialize(newest_facts(lake).join(loaded, "movie_id", "left_semi"))
    clean = facts.withColumnRenamed("movie_id", "id")
    children = {"warehouse_directors": ("director_name", M.build_director_info(clean)), "warehouse_genres": ("genre", M.build_movie_genres(clean))}
    movies = materialize(refreshed_movies(wh.table("warehouse_movies"), facts))
    stale = {"warehouse_movies": movies.where("changed").select("movie_id")}
    for table, (column, wanted) in children.items():
        stale[table] = materialize(changed_children(wh.table(table), wanted, column))
    changed = materialize(stale["warehouse_movies"].unionByName(stale["warehouse_directors"]).unionByName(stale["warehouse_genres"]).distinct())

    def log(step: str) -> None:
        wh.append(UPDATE_LOG, wh.spark.range(1).select(F.localtimestamp().alias("at"), F.lit(step).alias("step")))

    if not changed.isEmpty():
        log("started")
        if not stale["warehouse_movies"].isEmpty():
            wh.replace("warehouse_movies", movies.drop("changed"))
        for table, (_, wanted) in children.items():
            if not stale[table].isEmpty():
                kept = wh.table(table).join(stale[table], "movie_id", "left_anti")
                wh.replace(table, kept.unionByName(wanted.join(stale[table], "movie_id", "left_semi")))
    last = wh.table(UPDATE_LOG).agg(F.max_by("step", F.struct("at", "step"))).first()[0]  # "started" sorts after "announced"
    if last == "started":
        event = E.control_event("update_warehouse", F.localtimestamp(), "update_process")
        if topic or kafka:
            E.publish(wh.spark.range(1).select(*event), topic, kafka)
        log("announced")
    return wh.table("warehouse_movies").join(changed, "movie_id", "left_semi").select(*MOVIE_COLUMNS)


def removed_films(pages: DataFrame) -> DataFrame:
    """Ids of films whose newest detail page answers 404."""
    film = F.regexp_extract("url", r"/movie/([0-9]+)\z", 1).try_cast("long")
    newest = pages.select(film.alias("movie_id"), "fetched_at", "page_id", "status_code").where("movie_id is not null").groupBy("movie_id").agg(
        F.max_by("status_code", F.struct("fetched_at", "page_id")).alias("status"))
    return newest.where("status = 404").select("movie_id")


def retire_films(wh: Warehouse, pages: DataFrame) -> DataFrame:
    """Take removed films out of all three tables; returns ``(movie_id, name,
    director_rows, genre_rows)`` of those that had a row in any. Child tables go
    first, so that a stopped run leaves no child without its film."""
    gone = materialize(removed_films(pages))
    count = lambda table, name: wh.table(table).join(gone, "movie_id", "left_semi").groupBy("movie_id").agg(F.count(F.lit(1)).alias(name))
    names = wh.table("warehouse_movies").join(gone, "movie_id", "left_semi").select("movie_id", "name")
    found = names.join(count("warehouse_directors", "director_rows"), "movie_id", "full").join(count("warehouse_genres", "genre_rows"), "movie_id", "full")
    found = materialize(found.select("movie_id", "name", F.coalesce("director_rows", F.lit(0)).alias("director_rows"), F.coalesce("genre_rows", F.lit(0)).alias("genre_rows")))
    for table in ("warehouse_directors", "warehouse_genres", "warehouse_movies"):
        rows = wh.table(table)
        if not rows.join(gone, "movie_id", "left_semi").isEmpty():
            wh.replace(table, rows.join(gone, "movie_id", "left_anti"))
    return found
