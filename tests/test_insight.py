"""Similar films, warehouse refresh, forecasts and run history, against reference SQL and hand-written rows."""

import datetime as dt
import math
import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from cinelake.functions import null_if_sentinel, parse_decimal
from cinelake.operators import duplicates, forecast, summaries, textsearch
from cinelake.operators.components import linked_groups
from cinelake.plans import insight, insight_sql, refresh
from cinelake.schemas import TEXT_FIELDS
from cinelake.session import new_run_folder
from cinelake.sources.warehouse import Warehouse
from cinelake.streaming import monitor
from tests.compare import assert_matches_sql, duck_for


def relevance_by_hand(films, query, k):
    """Plain BM25 over all texts, with words split by character category."""
    def split(text):
        text = unicodedata.normalize("NFC", unicodedata.normalize("NFC", text).lower())
        return "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in text).split()

    texts = {i: split(" ".join("" if t in (None, "N/A") else t for t in parts)) for i, *parts in films}
    mean, scores = sum(map(len, texts.values())) / len(texts), {}
    for word in set(split(query)):
        holders = [i for i, t in texts.items() if word in t]
        for i in holders:
            f = texts[i].count(word)
            scores[i] = scores.get(i, 0) + math.log(1 + (len(texts) - len(holders) + 0.5) / (len(holders) + 0.5)) * f * 2.2 / (f + 0.3 + 0.9 * len(texts[i]) / mean)
    first = sorted(scores.items(), key=lambda s: (-round(s[1], 9), s[0]))[:k]
    return [(query, n, i, pytest.approx(s)) for n, (i, s) in enumerate(first, 1)]


def test_text_search_equals_plain_scoring(spark, odd):
    films = [tuple(r) for r in spark.read.parquet(f"{odd}/warehouse_movies.parquet").select("movie_id", "name", "overview").collect()]
    got = sorted(tuple(r) for r in insight.search_text(spark, odd).collect())
    assert got == sorted((w for q in insight.QUERIES for w in relevance_by_hand(films, q, 10)), key=lambda w: w[:2])


def test_text_search_on_odd_texts(spark):
    films = [(1, "Cafe\u0301 No\u0308el 7", None), (2, "N/A", "CAFÉ, café; cafe"), (3, None, "N/A"), (4, "", "x" * 9000), (5, "Cafe", "noël")]
    folder = new_run_folder(spark, "index-test")
    table = spark.createDataFrame([(*f, "extra") for f in films], "movie_id long, name string, overview string, word string")
    textsearch.write_index(table, folder)
    asked = ["café", "NOËL 7 noël", "", "nothing here"]
    got = sorted(tuple(r) for r in textsearch.search(spark, folder, asked, 2).collect())
    assert got == sorted((w for q in asked for w in relevance_by_hand(films, q, 2)), key=lambda w: w[:2])
    textsearch.write_index(table.limit(0), empty := new_run_folder(spark, "index-test"))
    assert textsearch.search(spark, empty, asked).count() == 0


@pytest.fixture
def small_warehouse(spark):
    run = new_run_folder(spark, "refresh-test")
    wh = Warehouse(spark, f"wh_{run[-12:]}", location=f"{run}/warehouse")
    wh.ensure_tables()
    film = lambda i, score, revenue=0.0: (i, f"Film {i}", 2001, 1.5, score, "Released", "English", 5.0, revenue, "x", "y")
    wh.append("warehouse_movies", spark.createDataFrame([film(1, 50.0), film(2, 60.0, 9.0), film(3, 70.0), film(4, 10.0)], wh.schema("warehouse_movies")))
    wh.append("warehouse_directors", spark.createDataFrame([(1, "Ann"), (2, "Bo"), (2, "Bo"), (3, "Cy"), (77, "Orphan")], wh.schema("warehouse_directors")))
    wh.append("warehouse_genres", spark.createDataFrame([(1, "Drama"), (2, "War"), (2, "Drama"), (3, "War"), (4, "N/A")], wh.schema("warehouse_genres")))
    return wh


def lake_rows(spark):
    """Made-up documents: a new score, an unchanged film with repeated director rows, a new genre list, a film not loaded."""
    doc = lambda i, day, **v: (f"/{i}/{day}", None, 1, i, *[v.get(c) for c in TEXT_FIELDS], (1, 1, f"2025-04-{day} 00:00:00"))
    rows = [doc(1, 10, score="40"), doc(1, 11, score="55", name="Film 1(2001)", revenue="-", budget="$5.0000001", director="N/A"),
            doc(2, 11, score="60", director="Bo", genre="['Drama', 'War']", revenue="-"), doc(3, 11, genre="['Drama', 'War']"), doc(5, 11, score="1")]
    text = ", ".join(f"{c} string" for c in TEXT_FIELDS)
    return spark.createDataFrame(rows, f"path string, ingest_date date, batch int, id long, {text}, metadata struct<page:int,index:int,time_craw:string>")


def tables_of(wh):
    return {t: sorted(map(tuple, wh.table(t).collect()), key=str) for t in ("warehouse_movies", "warehouse_directors", "warehouse_genres")}


def test_refresh_changes_only_what_is_known(spark, small_warehouse):
    wh, topic = small_warehouse, new_run_folder(spark, "refresh-topic")
    before = tables_of(wh)
    changed = {r.movie_id: r for r in refresh.refresh_warehouse(wh, lake_rows(spark), topic).collect()}
    assert sorted(changed) == [1, 2, 3] and changed[1].score == 55.0 and changed[1].name == "Film 1" and changed[2].revenue == 9.0
    after = tables_of(wh)
    assert after["warehouse_directors"] == sorted([(1, "Ann"), (2, "Bo"), (3, "Cy"), (77, "Orphan")], key=str)
    assert after["warehouse_genres"] == sorted([(1, "Drama"), (2, "War"), (2, "Drama"), (3, "Drama"), (3, "War"), (4, "N/A")], key=str)
    assert len(after["warehouse_movies"]) == 4 and before["warehouse_movies"][1:] == after["warehouse_movies"][1:]
    assert refresh.refresh_warehouse(wh, lake_rows(spark), topic).count() == 0 and tables_of(wh) == after
    events = spark.read.parquet(topic).collect()
    assert len(events) == 1 and events[0].topic == "update_warehouse" and bytes(events[0].key).startswith(b"update_warehouse_2")


def test_stopped_refresh_is_finished_by_the_next_one(spark, small_warehouse, monkeypatch):
    wh, topic, replace = small_warehouse, new_run_folder(spark, "refresh-topic"), Warehouse.replace

    def stop_at_genres(self, table, rows):
        if table == "warehouse_genres":
            raise InterruptedError
        replace(self, table, rows)

    monkeypatch.setattr(Warehouse, "replace", stop_at_genres)
    with pytest.raises(InterruptedError):
        refresh.refresh_warehouse(wh, lake_rows(spark), topic)
    monkeypatch.setattr(Warehouse, "replace", replace)
    assert [r.movie_id for r in refresh.refresh_warehouse(wh, lake_rows(spark), topic).collect()] == [3]
    assert (3, "Drama") in tables_of(wh)["warehouse_genres"] and spark.read.parquet(topic).count() == 1


def test_retired_films_leave_all_tables(spark, small_warehouse):
    page = lambda i, film, status, hour: (i, f"https://x.test/movie/{film}", status, dt.datetime(2025, 4, 1, hour))
    pages = spark.createDataFrame([page(1, 2, 200, 1), page(2, 2, 404, 2), page(3, 1, 404, 1), page(4, 1, 503, 2), page(5, 77, 404, 1), page(6, 900, 404, 1),
                                   page(7, "3-name", 404, 1)], "page_id long, url string, status_code int, fetched_at timestamp_ntz")
    got = sorted(map(tuple, refresh.retire_films(small_warehouse, pages).collect()))
    assert got == [(2, "Film 2", 2, 2), (77, None, 1, 0)]
    left = tables_of(small_warehouse)
    assert {r[0] for r in left["warehouse_movies"]} == {1, 3, 4} and {r[0] for r in left["warehouse_directors"]} == {1, 3}
    assert refresh.retire_films(small_warehouse, pages).count() == 0


@pytest.mark.parametrize("name", ["trace_events", "plan_recrawl", "monitor_runs"])
def test_run_history_and_recrawl_plan(spark, odd, name):
    assert_matches_sql(getattr(insight, name)(spark, odd), duck_for(odd), getattr(insight_sql, f"{name.upper()}_SQL"))


def test_runs_followed_in_parts_with_a_restart(spark, odd):
    updates, folder = spark.read.parquet(f"{odd}/task_events.parquet"), new_run_folder(spark, "follow-test")
    for part in (2, 0, 1):  # later updates come first, and each part in a stream of its own
        updates.where(F.col("seq") % 3 == part).write.mode("append").parquet(f"{folder}/in")
        stream = spark.readStream.schema(updates.schema).parquet(f"{folder}/in")
        monitor.follow_runs(stream, f"{folder}/out", available_now=True).awaitTermination()
    assert_matches_sql(monitor.current_runs(spark, f"{folder}/out"), duck_for(odd), insight_sql.MONITOR_RUNS_SQL)


FILM = "id long, budget_usd double, runtime_h double, score double, release_year int, language string, status string, revenue_usd double"


def test_forecasts_follow_the_budget(spark):
    rng = random.Random(4)
    budgets = [math.exp(rng.uniform(12, 19)) for _ in range(300)]
    films = [(i, b, None if i % 7 == 0 else 1.5, 60.0, 2001, "en", None, None if i % 4 == 0 else 3 * b * math.exp(rng.gauss(0, .3))) for i, b in enumerate(budgets)]
    out = new_run_folder(spark, "forecast-test")
    got = {r.id: r for r in forecast.forecast_revenue(spark.createDataFrame(films, FILM), out).collect()}
    assert len(got) == 300 and all(0 < r.predicted_usd < float("inf") for r in got.values())
    assert all(abs(math.log(got[i].predicted_usd / (3 * b))) < 0.5 for i, b in enumerate(budgets))
    models = spark.read.parquet(out).collect()
    assert len(models) == 4 and min(models, key=lambda m: m.error).chosen and sum(m.chosen for m in models) == 1


def test_forecast_leaves_out_the_film_itself(spark):
    film = lambda i, revenue: (i, None, None, None, None, None, None, revenue)
    ask = lambda rows: {r.id: r.predicted_usd for r in forecast.forecast_revenue(spark.createDataFrame(rows, FILM), new_run_folder(spark, "forecast-test")).collect()}
    assert ask([film(1, 10.0), film(2, 1000.0), film(3, 0.0)]) == pytest.approx({1: 1000.0, 2: 10.0, 3: 100.0})
    assert ask([film(1, 10.0), film(2, None)])[1] is None and ask([]) == {}


def test_groups_of_linked_nodes(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (3, 2)]
    got = {r.node: r.root for r in linked_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 10 for i in range(11, 61)} | {i: 100 for i in range(101, 140)} | {3: 2}


def within_one(a, b):
    """Whether one changed character that is no digit makes two different texts equal."""
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    rest = (a[i + 1:], b[i + 1:]) if len(a) == len(b) else (a[i:], b[i + 1:])
    return a != b and rest[0] == rest[1] and not any(c.isdigit() for c in b[i:i + 1] + (a[i:i + 1] if len(a) == len(b) else ""))


def test_duplicates_equal_brute_force(spark):
    names = ["Saga", "saga ", "Sga", "Saga 2", "Saga 3", "Saga", "Ságá", "Ságá", "Săgá", "N/A", "n/a", " ", None, "The  End", "the\tend", "The Ends", "The Endsy"]
    films = [(i, n, None if i == 5 else 2000 + (i == 0)) for i, n in enumerate(names + names[1:6])]
    people = [(i, d) for i, *_ in films for d in (["Ann"] if i % 5 else ["ann ", "Bo", "Ann"])] + [(1, None), (2, "N/A")]
    tidy = lambda t: None if t is None or unicodedata.normalize("NFC", " ".join(t.lower().split())) in ("", "n/a") else unicodedata.normalize("NFC", " ".join(t.lower().split()))
    by = {i: {tidy(d) for j, d in people if i == j} - {None} for i, *_ in films}
    root = {i: i for i, *_ in films}
    for _ in films:
        for i, n, y in films:
            for j, m, z in films:
                a, b = tidy(n), tidy(m)
                if a and b and y and y == z and by[i] & by[j] and (a == b or within_one(a, b)):
                    root[i] = root[j] = min(root[i], root[j])
    got = duplicates.merge_duplicates(spark.createDataFrame(films, "movie_id long, name string, release_year int"),
                                      spark.createDataFrame(people, "movie_id long, director_name string")).collect()
    assert {r.movie_id: r.canonical_id for r in got} == root and len(got) == len(films)
    assert all(r.group_size == list(root.values()).count(r.canonical_id) for r in got)


def test_similar_titles_are_found_without_sending_their_keys_to_every_executor(spark):
    names = ["saga", "sga", "sagas", "sage", "other", "s", "t"]
    titles = spark.createDataFrame([(i, 2000, "ann", n) for i, n in enumerate(names)] + [(7, 2001, "ann", "saga"), (8, 2000, "bo", "saga")],
                                   "title long, release_year int, director string, name string")
    near = duplicates.similar_titles(titles)
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()
    found = {tuple(r) for r in near.collect()}
    assert found >= {(i, j) for i, a in enumerate(names) for j, b in enumerate(names) if i < j and within_one(a, b)}
    assert not {i for pair in found for i in pair} & {4, 7, 8}


def test_period_figures_come_from_daily_summaries(spark, odd):
    lake, folder = spark.read.parquet(f"{odd}/lake_docs.parquet"), new_run_folder(spark, "summary-test")
    half = dt.date(2025, 4, 20)
    summaries.add_days(lake.where(F.col("ingest_date") <= half), folder)
    summaries.add_days(lake, folder)  # adds the days after that one only
    got = {(r.first_day, r.last_day, r.language): r for r in summaries.summarize_periods(summaries.read_summaries(spark, folder)).collect()}
    rows = [(r.ingest_date, r.language, r.id, r.s) for r in lake.where("id is not null").select("ingest_date", "language", "id", parse_decimal(null_if_sentinel("score")).alias("s")).collect()]
    periods = {p for d, *_ in rows for p in (
        (d - dt.timedelta(d.weekday()), d + dt.timedelta(6 - d.weekday())), (d.replace(day=1), (d.replace(day=28) + dt.timedelta(4)).replace(day=1) - dt.timedelta(1)))}
    assert set(got) == {(*p, l) for p in periods for d, l, *_ in rows if p[0] <= d <= p[1]}
    for (first, last, language), r in got.items():
        mine = [x for x in rows if first <= x[0] <= last and x[1] == language]
        films, scores = len({x[2] for x in mine}), [x[3] for x in mine if x[3] is not None]
        assert r.documents == len(mine) and abs(r.films - films) <= max(1, 0.05 * films)
        assert (r.mean_score is None) == (r.median_score is None) == (not scores)
        if scores:
            assert r.mean_score == pytest.approx(sum(scores) / len(scores))
            assert min(sum(s <= r.median_score for s in scores), sum(s >= r.median_score for s in scores)) >= 0.48 * len(scores)
