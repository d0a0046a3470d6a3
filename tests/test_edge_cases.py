"""Expected values for inputs that are easily got wrong."""

import datetime as dt
import posixpath

import pytest
from pyspark.sql import functions as F

from cinelake import functions as CF
from cinelake.operators import profile
from cinelake.operators.pages import page_fields
from cinelake.schemas import CONTROL_EVENT, NOTEBOOK_COLUMNS
from cinelake.session import new_run_folder, read_table
from cinelake.streaming import events as E


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_times_do_not_depend_on_the_session_zone(spark, new_york):
    times = spark.createDataFrame([(dt.datetime(2025, 3, 9, 2, 30), dt.datetime(2025, 3, 9, 3, 30, 0, 500000))], "a timestamp_ntz, b timestamp_ntz")
    row = times.select(*CF.format_stamps(F.col("a")), CF.seconds_between(F.col("a"), F.col("b")).alias("s"),
                       CF.seconds_between(F.col("b"), F.col("a")).alias("back"), E.event_time(F.lit("2025-03-09 02:30:00")).alias("e")).first()
    assert tuple(row)[:5] == ("2025-03-09", "2025-03-09 02:30:00", "02:30:00", "20250309023000", "20250309_023000")
    assert (float(row.s), float(row.back), row.e) == (3600.5, -3600.5, dt.datetime(2025, 3, 9, 2, 30))


def test_only_one_whole_json_object_is_decoded(spark):
    # Deliberately corrupted values, made up for the test.
    values = {b'{"status":"a"}': "a", b' {"status" : "b"} ': "b", b'{"status":"a"} trailing': None, b"{'status':'a'}": None, b'{"status":"a"},{"status":"b"}': None,
              b'[{"status":"a"}]': None, b'{"status":"a"': None, b"\xff": None, b"": None, b'"x"': None}
    df = spark.createDataFrame([(bytearray(v),) for v in values], "v binary")
    got = df.select("v", CF.decode_json_object(F.col("v"), CONTROL_EVENT)["status"].alias("s")).collect()
    assert {bytes(r.v): r.s for r in got} == values


def test_published_records_have_their_own_offsets(spark):
    topic = posixpath.join(new_run_folder(spark, "offsets"), "new_data")
    events = spark.createDataFrame([("new_data", f"k{i}", "{}") for i in range(5)] + [("new_data", "k0", "{}")], "topic string, key string, value string")
    for _ in range(2):
        E.publish(events, topic)
    assert sorted(r.offset for r in spark.read.parquet(topic).collect()) == list(range(12))


def test_streams_read_files_and_folders_alike(spark, sf001):
    file = posixpath.join(sf001, "control_events.parquet")
    folder = posixpath.join(new_run_folder(spark, "as-folder"), "control_events.parquet")
    spark.read.parquet(file).repartition(3).write.parquet(folder)
    counts = [tuple(x.count() for x in E.consume(spark, E.read_control_stream(spark, table), "new_data", new_run_folder(spark, "alike"))) for table in (file, folder)]
    assert counts[0] == counts[1] and counts[0][0] > 0


def test_any_page_can_be_parsed():
    deep = page_fields("<p>" * 10_000 + "<h2>Title</h2>")
    broken = page_fields("<h2>A</h2><![foo[bar]]><span class=release>2001</span>")
    assert deep["h2"] == "Title" and (broken["h2"], broken["release"]) == ("A", "2001")


def test_profiles_keep_every_column(spark, sf001):
    films = read_table(spark, sf001, "notebook_films").select(*NOTEBOOK_COLUMNS)
    for rows in (films.limit(0), films.withColumns({c: F.lit(None).cast("string") for c in NOTEBOOK_COLUMNS})):
        assert {r.column_name: (r.num_diff_vals, r.distribution) for r in profile.categorical_profile(rows).collect()} == {c: (0, {}) for c in ("Genre", "Status", "Language")}
        numbers = profile.numeric_profile(rows).collect()
        assert len(numbers) == 4 and all(v is None for r in numbers for v in tuple(r)[1:])
        assert profile.missing_ratio(rows).count() == profile.quality_profile(rows).count() == len(NOTEBOOK_COLUMNS)


def test_quartiles_of_repeated_values(spark, sf001):
    blank = {c: F.lit(None).cast("string") for c in NOTEBOOK_COLUMNS}
    scores = spark.createDataFrame([("1",), ("2",), ("4",), ("10",)], "s string")
    rows = scores.withColumns({**blank, "score": F.col("s"), "budget": F.when(F.col("s") != "10", "$5").otherwise("$9")}).select(*NOTEBOOK_COLUMNS)
    got = {r.column_name: r for r in profile.numeric_profile(rows).collect()}
    assert (got["score"].q25, got["score"].q50, got["score"].q75) == (1.75, 3.0, 5.5) and got["score"].std == pytest.approx(4.0311, abs=1e-4)
    assert (got["budget"].q25, got["budget"].q50, got["budget"].q75) == (5.0, 5.0, 6.0)


def test_text_lengths_are_copied(spark):
    from cinelake.sources import warehouse as W
    import uuid
    source, target = (W.Warehouse(spark, f"{n}_{uuid.uuid4().hex[:8]}") for n in ("src", "dst"))
    source.ensure_database()
    spark.sql(f"CREATE TABLE {source.name('t')} (a VARCHAR(10), b INT) USING parquet")
    W.copy_table_layout(source, target, "t")
    assert [(r.col_name, r.data_type) for r in spark.sql(f"DESCRIBE TABLE {target.name('t')}").collect()] == [("a", "varchar(10)"), ("b", "int")]


def test_a_number_before_a_line_break_is_no_number(spark):
    assert spark.range(1).select(CF.parse_decimal(F.lit("66.0\n"))).first()[0] is None


def test_a_failed_cleaning_is_audited(spark, sf001):
    from cinelake.plans import etl
    seen = []

    def audit(wh, days, status, user, run_date):
        seen.append((status, [tuple(r) for r in days.collect()]))

    lake = read_table(spark, sf001, "lake_docs").withColumn("id", F.raise_error(F.lit("unreadable")).cast("long"))
    day = dt.date(2025, 4, 8)
    before, etl.audit_days = etl.audit_days, audit
    try:
        with pytest.raises(Exception, match="unreadable"):
            etl.run_etl(spark, lake, None, day, new_run_folder(spark, "failed"), "u")
    finally:
        etl.audit_days = before
    assert seen == [("FAILED", [(day, 0)])]
