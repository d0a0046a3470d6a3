"""Round trips through files, the lake and control streams.

Values below, including the broken JSON and odd text, are made up for the tests.
"""

import datetime as dt
import json
import os
import posixpath

from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.schemas import RECORD_FIELDS
from cinelake.session import new_run_folder
from cinelake.sources import documents as D
from cinelake.sources import lake as L
from cinelake.sources.csvfiles import read_csv, write_csv
from cinelake.streaming import events as E

ODD_TEXT = [" -", "-", "", None, 'say "hi", then\nleave', "Tiếng Việt; English", "  spaced  ", "N/A"]


def test_csv_round_trip_keeps_values(spark):
    schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("v", T.StringType())])
    df = spark.createDataFrame(list(enumerate(ODD_TEXT)) + [(99, "dup"), (99, "dup")], schema)
    path = posixpath.join(new_run_folder(spark, "csv-test"), "x.csv")
    write_csv(df, path)
    back = sorted((r.k, r.v) for r in read_csv(spark, path, schema).collect())
    assert back == sorted((k, v) for k, v in df.collect())
    nulled = {r.k: r.v for r in read_csv(spark, path, schema, null_values=("N/A", "")).collect()}
    assert nulled[2] is None and nulled[7] is None and nulled[0] == " -"


def test_documents_round_trip_and_corrupt_file(spark):
    rows = [("b/movie_1.json", 5, "Tên phim(2020)", '["x"]', (1, 2, "2025-04-08 10:00:00"), None),
            ("b/movie_2.json", 6, None, None, None, None),
            ("b/movie_3.json", None, None, None, None, '{\n    "id": 1')]
    df = spark.createDataFrame(rows, "file string, id bigint, name string, genre string, "
                                     "metadata struct<page:int,index:int,time_craw:string>, text string")
    root = new_run_folder(spark, "docs-test")
    assert D.write_documents(df, root).count() == 3
    with open(os.path.join(root.replace("file:", ""), "b", "movie_1.json")) as f:
        doc = json.load(f)
    assert doc["id"] == 5 and doc["metadata"]["time_craw"] == "2025-04-08 10:00:00"
    back = {r.path: r for r in D.read_documents(spark, root).collect()}
    assert back["/b/movie_1.json"].name == "Tên phim(2020)" and back["/b/movie_1.json"].id == "5"
    assert back["/b/movie_2.json"].metadata is None
    bad = back["/b/movie_3.json"]
    assert bad.id is None and bad.metadata is None


def test_documents_are_rendered_by_spark_with_all_fields(spark):
    rows = [("b/1.json", 5, 'Tên "phim"\n', (1, None, "2025-04-08 10:00:00")), ("b/2.json", 6, None, None)]
    root = new_run_folder(spark, "docs-rendered")
    written = D.write_documents(spark.createDataFrame(rows, "file string, id bigint, name string, metadata struct<page:int,index:int,time_craw:string>"), root)
    assert "MapInPandas" not in written._jdf.queryExecution().executedPlan().toString()  # Python only puts the texts in place
    sizes = {r.file: r.bytes for r in written.collect()}
    for file, i, name, metadata in rows:
        with open(os.path.join(root.replace("file:", ""), file), encoding="utf-8") as f:
            doc = json.loads(text := f.read())
        assert sizes[file] == len(text.encode()) and text.count("\n") > 12
        want = dict.fromkeys(RECORD_FIELDS) | {"id": i, "name": name}
        assert doc == want | ({"metadata": dict(zip(("page", "index", "time_craw"), metadata))} if metadata else {})


def test_documents_are_read_in_few_tasks_and_numbers_as_written(spark):
    # Made-up documents in folders of different depth, with numbers where texts are usual.
    texts = {"a b.json": '{"id": 1, "score": 5.50, "budget": 1000000000.0, "name": "Part: 2.50, \\"x\\": 1.0"}', "x/y/z.json": '{"id": 2, "metadata": {"page": 3}}',
             "x/list.json": '[{"id": 3}, {"id": 4}]', "x/_hidden.json": '{"id": 5}', "x/cut.json": '{"id": 6'}
    texts |= {f"many/{i}.json": f'{{"id": {100 + i}}}' for i in range(60)}
    root = new_run_folder(spark, "docs-few-tasks")
    D.write_documents(spark.createDataFrame(list(texts.items()), "file string, text string"), root).count()
    back = D.read_documents(spark, root)
    assert back.rdd.getNumPartitions() <= 8  # not one for every few files
    rows = back.collect()
    first = next(r for r in rows if r.id == "1")
    assert (first.path, first.score, first.budget, first.name) == ("/a b.json", "5.50", "1000000000.0", 'Part: 2.50, "x": 1.0')
    assert next(r for r in rows if r.id == "2").metadata.page == 3
    assert sorted((r.path, r.id or "") for r in rows if r.path.startswith("/x/")) == [("/x/cut.json", ""), ("/x/list.json", "3"), ("/x/list.json", "4"), ("/x/y/z.json", "2")]
    assert len(rows) == 65


def _lake_rows(spark, rows):
    return spark.createDataFrame(rows, (
        "path string, ingest_date date, batch int, id bigint, name string, release_year string, "
        "genre string, runtime string, score string, director string, status string, language string, "
        "budget string, revenue string, image string, overview string, "
        "metadata struct<page:int,index:int,time_craw:string>"))


def _doc(day, batch, i, name):
    return (f"/lake/movies/{day}/batch_{batch}/movie_{i}.json", dt.date.fromisoformat(day), batch, i,
            name, None, None, None, None, None, None, None, None, None, None, None, (1, i, "t"))


def test_land_replaces_same_names_only(spark):
    root = posixpath.join(new_run_folder(spark, "lake-test"), "movies")
    L.write_lake(_lake_rows(spark, [_doc("2025-04-01", 1, 1, "old-1"), _doc("2025-04-01", 1, 2, "old-2"),
                                    _doc("2025-04-02", 1, 1, "d2-1"), _doc("2025-04-02", 2, 9, "d2-9")]), root)
    staged = L.read_lake_day(L.read_lake(spark, root), "2025-04-01")
    for _ in range(2):
        L.land(spark, root, staged.where(F.col("name") == "old-1"), "2025-04-02")
        lake = L.read_lake(spark, root)
        day2 = {r.path: r.name for r in L.read_lake_day(lake, "2025-04-02").collect()}
        assert day2 == {"/lake/movies/2025-04-02/batch_1/movie_1.json": "old-1",
                        "/lake/movies/2025-04-02/batch_2/movie_9.json": "d2-9"}
        assert L.read_lake_day(lake, "2025-04-01").count() == 2


def test_one_day_is_read_from_its_own_folders_one_file_per_batch(spark):
    root = posixpath.join(new_run_folder(spark, "lake-day"), "movies")
    docs = [_doc(f"2025-04-0{d}", b, 20 * b + i, "x") for d in (1, 2) for b in (1, 2, 3) for i in range(20)]
    L.write_lake(_lake_rows(spark, docs).repartition(5), root)
    day = L.read_lake(spark, root, day="2025-04-02")
    files = day.inputFiles()
    assert len(files) == 3 and all("/ingest_date=2025-04-02/batch=" in f for f in files)
    assert {r.path for r in day.collect()} == {d[0] for d in docs if "2025-04-02" in d[0]}
    assert L.read_lake(spark, root, day=dt.date(2025, 4, 3)).count() == 0
    assert L.read_lake(spark, root).count() == len(docs)


def test_many_batch_folders_are_listed_by_few_tasks(spark):
    root = posixpath.join(new_run_folder(spark, "lake-folders"), "movies")
    L.write_lake(_lake_rows(spark, [_doc("2025-04-01", b, b, "x") for b in range(200)]), root)
    usual, sc = spark.conf.get(L.LISTING_TASKS), spark.sparkContext
    sc.setJobGroup("lake-listing", "list one day")
    try:
        day = L.read_lake(spark, root, day="2025-04-01")
        jobs = sc.statusTracker().getJobIdsForGroup("lake-listing")
        stages = [sc.statusTracker().getStageInfo(i) for j in jobs for i in sc.statusTracker().getJobInfo(j).stageIds]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert stages and max(s.numTasks for s in stages) <= 4 * sc.defaultParallelism
    assert day.count() == 200 and spark.conf.get(L.LISTING_TASKS) == usual


def test_read_lake_day_prunes_partitions(spark):
    root = posixpath.join(new_run_folder(spark, "lake-prune"), "movies")
    L.write_lake(_lake_rows(spark, [_doc("2025-04-01", 1, 1, "a"), _doc("2025-04-03", 1, 1, "b")]), root)
    day = L.read_lake_day(L.read_lake(spark, root), "2025-04-03")
    plan = day._jdf.queryExecution().executedPlan().toString()
    pruning = plan[plan.index("PartitionFilters: ["):].split("]")[0]
    assert "ingest_date" in pruning
    assert [r.name for r in day.collect()] == ["b"]


def _records(spark, folder, rows):
    df = spark.createDataFrame(rows, E.RECORD_SCHEMA)
    df.write.mode("append").parquet(folder)


def test_consume_restart_delivers_once(spark):
    run = new_run_folder(spark, "consume-test")
    src = posixpath.join(run, "topic")
    t = dt.datetime(2025, 4, 8, 7, 0, 0)
    good = json.dumps({"status": "new_data", "timestamp": "2025-04-08 06:59:00", "source": "etl_process"})
    _records(spark, src, [
        (b"new_data_20250408065900", good.encode(), "new_data", 0, 0, t, 0),
        (b"new_data_20250408065900", good.encode(), "new_data", 0, 1, t, 0),
        (None, b'{"status": "new_da', "new_data", 0, 2, t, 0),
        (None, None, "new_data", 0, 3, t, 0),
        (b"k", b'{"status": "update_warehouse"}', "update_warehouse", 0, 0, t, 0),
    ])
    out = posixpath.join(run, "out")
    events, rejects = E.consume(spark, E.read_control_stream(spark, src), "new_data", out)
    assert sorted(r.offset for r in events.collect()) == [0, 1]
    assert sorted(r.offset for r in rejects.collect()) == [2, 3]
    _records(spark, src, [(b"x", json.dumps({"status": "new_data", "extra": 1}).encode(),
                           "new_data", 0, 4, t, 0)])
    events, rejects = E.consume(spark, E.read_control_stream(spark, src), "new_data", out)
    got = sorted((r.offset, r.event_ts) for r in events.collect())
    assert got == [(0, dt.datetime(2025, 4, 8, 6, 59)), (1, dt.datetime(2025, 4, 8, 6, 59)), (4, None)]
    assert rejects.count() == 2


def test_event_etl_restart_matches_one_run(spark, sf001):
    from cinelake.session import read_table
    from cinelake.sources.warehouse import Warehouse
    from cinelake.streaming.trigger import load_on_events
    import uuid

    lake = read_table(spark, sf001, "lake_docs")
    days = [r[0] for r in lake.select("ingest_date").distinct().orderBy("ingest_date").limit(3).collect()]
    t = dt.datetime(2025, 5, 1, 12, 0, 0)

    def event(offset, day, status="new_data"):
        body = json.dumps({"status": status, "timestamp": f"{day} 08:00:00", "source": "etl_process"})
        return (f"{status}_x".encode(), body.encode(), "new_data", 0, offset, t, 0)

    first = [event(0, days[1]), event(1, days[0]), event(2, days[1])]
    # Made-up late, repeated and invalid events arriving after a restart.
    later = [event(3, days[2]), event(4, days[0]), event(5, days[2], status="update_warehouse"),
             (None, b"{broken", "new_data", 0, 6, t, 0)]

    def fresh(label):
        return Warehouse(spark, f"ev_{label}_{uuid.uuid4().hex[:8]}",
                         location=new_run_folder(spark, f"ev-{label}") + "/db")

    run = new_run_folder(spark, "events-restart")
    src, out = posixpath.join(run, "topic"), posixpath.join(run, "out")
    wh = fresh("restart")
    _records(spark, src, first)
    load_on_events(spark, E.read_control_stream(spark, src), lambda: lake, wh, out, "u")
    _records(spark, src, later)
    restarted = load_on_events(spark, E.read_control_stream(spark, src), lambda: lake, wh, out, "u").collect()

    src2, out2 = posixpath.join(run, "topic2"), posixpath.join(run, "out2")
    wh2 = fresh("once")
    _records(spark, src2, first + later)
    once = load_on_events(spark, E.read_control_stream(spark, src2), lambda: lake, wh2, out2, "u").collect()

    def key(r):
        return (r.movie_id, r.event_day)
    assert sorted(map(key, restarted)) == sorted(map(key, once))
    for table in ("warehouse_movies", "warehouse_directors", "warehouse_genres"):
        assert sorted(map(tuple, wh.table(table).collect()), key=repr) == sorted(
            map(tuple, wh2.table(table).collect()), key=repr)
    assert {r.event_day for r in once} <= set(days)
    rejects = spark.read.parquet(posixpath.join(out, "rejects"))
    assert sorted(r.offset for r in rejects.collect()) == [5, 6]


def test_legacy_documents_with_bare_nan_read_as_text(spark):
    # A made-up document in the legacy layout: indented, ASCII-escaped, bare NaN values.
    text = ('{\n    "id": 7,\n    "name": "Ph\\u00edm(2025)",\n    "release_year": "04/04/2025 (PH",\n'
            '    "genre": "[]",\n    "runtime": NaN,\n    "score": 0,\n    "director": NaN,\n'
            '    "metadata": {\n        "page": 3,\n        "index": 3,\n'
            '        "time_craw": "2025-04-08 15:11:18"\n    }\n}')
    df = spark.createDataFrame([("batch_3/movie_43.json", text)], "file string, text string")
    root = new_run_folder(spark, "legacy-docs")
    D.write_documents(df, root).count()
    r = D.read_documents(spark, root).collect()[0]
    assert (r.id, r.name, r.runtime, r.score, r.director, r.genre) == ("7", "Phím(2025)", "NaN", "0", "NaN", "[]")
    assert r.metadata.time_craw == "2025-04-08 15:11:18"
