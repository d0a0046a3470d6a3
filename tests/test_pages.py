"""Extraction from stored pages: exact round trips of test-built pages.

All page content below is made up for the tests. Pages are rendered from known
records with the site's markup, parsed back, and compared field by field; odd
pages (missing sections, unclosed tags, script text, entities, failed fetches,
repeated fetches) check the defaults and tie rules.
"""

import datetime as dt
import html as htmllib

import pyarrow as pa
import pytest

from cinelake.operators import extract as X
from cinelake.operators import pages as P
from cinelake.operators.pages import page_fields

BASE = "https://films.example/movie"


def detail_html(rec: dict, *, facts=True, genres=True, extra="") -> str:
    e = htmllib.escape
    g = ""
    if genres:
        g = '<span class="genres">' + ", ".join(f'<a href="/genre/{i}">{e(x)}</a>' for i, x in enumerate(rec["genre"])) + "</span>"
    f = ""
    if facts:
        f = ('<section class="facts left_column">'
             f'<p><strong><bdi>Status</bdi></strong> {e(rec["status"])}</p>'
             f'<p><strong><bdi>Original Language</bdi></strong> {e(rec["language"])}</p>'
             f'<p><strong><bdi>Budget</bdi></strong> {e(rec["budget"])}</p>'
             f'<p><strong><bdi>Revenue</bdi></strong> {e(rec["revenue"])}</p></section>')
    return (
        '<html><head><script>var s = "<h2>not a title</h2>"; var p = "</p>";</script></head><body>'
        '<div class="ad"><p>Sponsored<section class="header poster">'
        f'<div class="title"><h2><a href="/movie/{rec["id"]}">{e(rec["title"])}</a> '
        f'<span class="tag release_date">({rec["year"]})</span></h2>'
        f'<div class="facts"><span class="release"> ({e(rec["date"])}) </span>{g}'
        f'<span class="runtime"> {e(rec["runtime"])} </span></div></div>'
        f'<div class="user_score_chart" data-percent="{rec["score"]}"></div>'
        f'<ol><li class="profile"><p><a href="/person/1">{e(rec["director"])}</a></p></li><li class="profile"><p><a>Other</a></p><li></ol>'
        f'<img class="poster lazyload" src="{e(rec["image"])}">'
        f'<div class="overview"><p>{e(rec["overview"])}</p></div>{f}{extra}</body></html>'
    )


RECORDS = [
    dict(id=11, title="Up", year=2009, date="05/29/2009 (US", genre=["Animation", "Family"],
         runtime="1h 36m", score="79", director="Pete D", status="Released", language="English",
         budget="$175,000,000.00", revenue="$735,099,082.00", image="https://img.example/up.jpg",
         overview='An old man & a "boy" <fly>.'),
    dict(id=12, title="Mùa Hè Tím", year=2020, date="01/01/2020 (VN", genre=["Phim Hài", "Children's"],
         runtime="45m", score="0", director="Nguyễn Văn A", status="Post Production",
         language="Tiếng Việt; English", budget="-", revenue="-", image="http://img.example/x.jpg",
         overview="Một câu chuyện."),
]


def test_page_fields_round_trip():
    for rec in RECORDS:
        f = page_fields(detail_html(rec))
        assert f["h2"] == f'{rec["title"]}({rec["year"]})'
        assert f["release"].strip("()") == rec["date"]
        assert f["genres"] == rec["genre"]
        assert f["runtime"] == rec["runtime"]
        assert f["score"] == rec["score"]
        assert f["director"] == rec["director"]
        assert f["image"] == rec["image"]
        assert f["overview"] == rec["overview"]
        assert f["title_anchor"] == rec["title"]
        assert f["release_date_tag"] == f'({rec["year"]})'


def _pages(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, url string, status_code int, html string, fetched_at timestamp_ntz")


def test_detail_fields_and_defaults(spark):
    t = dt.datetime(2025, 4, 8, 10, 0, 0)
    bare = "<html><body><h2>Only a title<p>unclosed</body></html>"
    rows = [
        (1, f"{BASE}/11", 200, detail_html(RECORDS[0]), t),
        (2, f"{BASE}/12", 200, detail_html(RECORDS[1], facts=False, genres=False), t),
        (3, f"{BASE}/13", 200, bare, t),
        (4, f"{BASE}/14", 404, "Not found", t),
        (5, f"{BASE}/15", 503, None, t),
        (6, f"{BASE}?page=1", 200, "<a href='/movie/11-up'>Up</a>", t),
    ]
    got = {r.page_id: r for r in X.extract_detail_fields(_pages(spark, rows)).collect()}
    assert set(got) == {1, 2, 3}
    a = got[1]
    assert (a.id, a.name, a.release_year, a.genre, a.runtime, a.score, a.director) == (
        11, "Up(2009)", "05/29/2009 (US", ["Animation", "Family"], "1h 36m", "79", "Pete D")
    assert (a.status, a.language, a.budget, a.revenue) == (
        "Released", "English", "$175,000,000.00", "$735,099,082.00")
    assert a.overview == 'An old man & a "boy" <fly>.'
    b = got[2]
    assert b.genre == ["N/A"] and (b.status, b.language, b.budget, b.revenue) == ("N/A",) * 4
    c = got[3]
    assert c.name == "Only a titleunclosed"
    assert (c.release_year, c.runtime, c.score, c.director, c.image, c.overview) == ("N/A",) * 6


def test_labelled_facts_rules(spark):
    t = dt.datetime(2025, 4, 8)
    facts = ('<section class="facts left_column"><p>Status Rumored</p><p>Budget $5.00 Budget x</p>'
             '<p>Status Released</p><p>Revenue of Original Language Budget</p></section>'
             '<section class="facts left_column"><p>Status Ignored</p></section>')
    rows = [(1, f"{BASE}/1", 200, f"<html><body>{facts}</body></html>", t)]
    r = X.extract_labelled_facts(_pages(spark, rows)).collect()[0]
    # First label contained wins per paragraph; the last paragraph of a label wins.
    assert (r.status, r.budget) == ("Released", "$5.00")
    assert r.language == "Budget"
    assert r.revenue == "N/A"


def test_listing_ids_first_appearance(spark):
    t = dt.datetime(2025, 4, 8)
    listing = ('<nav><a href="/movie/top-rated">Top</a><a href="/tv/9">TV</a></nav>'
               '<script>var a = "<a href=\\"/movie/999\\">x</a>";</script>'
               '<a href="/movie/30-c">C</a><a href="/movie/10-a">A</a><a href="/movie/30-c">C</a>'
               '<a href="https://films.example/movie/20">B</a><!-- <a href="/movie/77">gone</a> -->')
    rows = [(7, f"{BASE}?page=3", 200, listing, t), (8, f"{BASE}?page=4", 429, listing, t)]
    got = sorted((r.page_no, r.position, r.film_id) for r in X.extract_listing_ids(_pages(spark, rows)).collect())
    assert got == [(3, 1, 30), (3, 2, 10), (3, 3, 20)]


def test_provenance_and_pairing_use_latest_good_fetch(spark):
    t0 = dt.datetime(2025, 4, 8, 9, 0, 0)
    t1 = dt.datetime(2025, 4, 9, 9, 30, 5)
    listing = '<a href="/movie/11-up">Up</a><a href="/movie/12-x">X</a><a href="/movie/13-y">Y</a>'
    rows = [
        (1, f"{BASE}?page=2", 200, listing, t0),
        (2, f"{BASE}/11", 200, detail_html(RECORDS[0]), t0),
        (3, f"{BASE}/11", 200, detail_html(RECORDS[0]), t1),
        (4, f"{BASE}/12", 404, "gone", t1),
        (5, f"{BASE}/13", 200, detail_html(dict(RECORDS[1], id=13)), t0),
    ]
    pages = _pages(spark, rows)
    prov = sorted(tuple(r) for r in X.add_crawl_provenance(pages).collect())
    assert prov == [(2, 1, 11, "2025-04-09 09:30:05"), (2, 3, 13, "2025-04-08 09:00:00")]
    pairs = sorted(tuple(r) for r in X.join_listing_details(pages).collect())
    assert pairs == [(1, 11, 3), (1, 13, 5)]
    recs = X.crawl_records(pages).collect()
    assert sorted((r["page"], r["index"], r["id"]) for r in recs) == [(2, 1, 11), (2, 3, 13)]


def test_notebook_rows_use_prefix_facts_and_raw_text(spark):
    t = dt.datetime(2025, 4, 8)
    rec = RECORDS[0]
    page = detail_html(rec, extra='<section class="facts left_column"><p>xStatus no</p></section>')
    rows = [(1, f"{BASE}/11", 200, page, t), (2, f"{BASE}/12", 200, "<html><h2>x</h2></html>", t)]
    got = {r.page_id: r for r in X.notebook_rows(_pages(spark, rows)).collect()}
    a = got[1]
    assert (a.film_name, a.released_year, a.genre, a.runtime, a.score) == (
        "Up", "2009", "['Animation', 'Family']", "1h 36m", "79")
    assert (a.status, a.language) == ("Released", "English")
    b = got[2]
    assert (b.film_name, b.genre, b.runtime, b.director, b.score, b.status) == (None, None, " -", " -", None, None)


@pytest.mark.parametrize("items,text", [
    (["Action", "Science Fiction"], "['Action', 'Science Fiction']"),
    ([], "[]"),
    (["Children's"], '["Children\'s"]'),
    (["Tiếng Việt"], "['Tiếng Việt']"),
])
def test_format_list_literal_matches_python_repr(spark, items, text):
    from pyspark.sql import functions as F
    from cinelake.functions import format_list_literal
    df = spark.createDataFrame([(items,)], "g array<string>")
    assert df.select(format_list_literal(F.col("g"))).first()[0] == text == repr(items)


def test_each_page_is_parsed_once(spark):
    pages = spark.createDataFrame([(1, f"{BASE}/1", 200, '<span class="release">(2001)</span>'), (2, f"{BASE}/2", 200, None)],
                                  "page_id long, url string, status_code int, html string")
    stripped = X.strip_outer_chars(pages)
    assert [tuple(r) for r in stripped.collect()] == [(1, "(2001)", "2001")]
    plan = stripped._jdf.queryExecution().executedPlan().toString()
    assert plan.count("_parse_pages(") == 1


def test_listing_pages_are_parsed_once(spark):
    pages = spark.createDataFrame([(1, f"{BASE}?page=3", 200, '<a href="/movie/7">x</a><a href="/movie/5">y</a>', dt.datetime(2025, 1, 1))],
                                  "page_id long, url string, status_code int, html string, fetched_at timestamp")
    ids = X.extract_listing_ids(pages)
    assert sorted(tuple(r) for r in ids.collect()) == [(1, 3, 1, 7), (1, 3, 2, 5)]
    assert ids._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("_parse_pages(") == 1


def test_parsed_pages_leave_a_task_in_small_parts():
    pages = pa.array(["<a href='/movie/1'>x</a>"] * (2 * P.PAGES_AT_ONCE + 5) + [None])
    parts = list(P._parse_pages.func(iter([pages, pages[:3]])))
    assert [len(p) for p in parts] == [P.PAGES_AT_ONCE, P.PAGES_AT_ONCE, 6, 3]
    assert parts[0][0].as_py()["anchors"] == ["/movie/1"] and parts[2][5].as_py()["anchors"] is None
