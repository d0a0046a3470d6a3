"""Parsing of stored HTML pages into the crawl record's raw fields.

HTML cannot be read by Spark's built-in expressions, so one Arrow UDF turns each page into a struct of raw element texts and attributes
with the standard library's ``html.parser``. Everything after that (defaults,
stripping, fact pivoting, joins and numbering) is native Spark.

Tree rules follow the common lenient parser: void elements never open, an end
tag closes the most recent open element of its name (and ignores stray ends),
script and style content is text of its own element only, and character
references are decoded.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# The parser travels inside the pickled UDF, so executors need not install
# this package to parse pages.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGES_AT_ONCE = 200
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link",
         "menuitem", "meta", "param", "source", "track", "wbr"}
_HIDDEN_TEXT = {"script", "style", "template"}


class _Element:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def has_class(self, name: str) -> bool:
        cls = self.classes()
        return name in cls or " ".join(cls) == name

    def iter(self):
        """All elements below, in document order, however deep they lie."""
        waiting = self.children[::-1]
        while waiting:
            child = waiting.pop()
            if isinstance(child, _Element):
                yield child
                waiting += child.children[::-1]

    def find(self, tag: str, cls: str | None = None) -> _Element | None:
        for el in self.iter():
            if el.tag == tag and (cls is None or el.has_class(cls)):
                return el
        return None

    def find_all(self, tag: str) -> list[_Element]:
        return [el for el in self.iter() if el.tag == tag]

    def strings(self):
        hidden = self.tag in _HIDDEN_TEXT
        waiting = [c for c in self.children[::-1] if not (hidden and isinstance(c, str))]
        while waiting:
            child = waiting.pop()
            if isinstance(child, str):
                yield child
            elif child.tag not in _HIDDEN_TEXT:
                waiting += child.children[::-1]

    def text(self, strip: bool) -> str:
        if strip:
            return "".join(s.strip() for s in self.strings() if s.strip())
        return "".join(self.strings())


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Element("[document]", {})
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        el = _Element(tag, {k: (v if v is not None else "") for k, v in attrs})
        self.stack[-1].children.append(el)
        if tag not in _VOID:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        el = _Element(tag, {k: (v if v is not None else "") for k, v in attrs})
        self.stack[-1].children.append(el)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def parse_marked_section(self, i, report=1):
        """Sections that HTML does not know are comments up to the next `>`."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i)

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse_html(html: str) -> _Element:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


PAGE_FIELDS = T.StructType([
    T.StructField("h2", T.StringType()),
    T.StructField("release", T.StringType()),
    T.StructField("release_raw", T.StringType()),
    T.StructField("genres", T.ArrayType(T.StringType())),
    T.StructField("genres_raw", T.ArrayType(T.StringType())),
    T.StructField("runtime", T.StringType()),
    T.StructField("runtime_raw", T.StringType()),
    T.StructField("score", T.StringType()),
    T.StructField("has_score_chart", T.BooleanType()),
    T.StructField("director", T.StringType()),
    T.StructField("director_raw", T.StringType()),
    T.StructField("has_profile", T.BooleanType()),
    T.StructField("image", T.StringType()),
    T.StructField("overview", T.StringType()),
    T.StructField("facts", T.ArrayType(T.StringType())),
    T.StructField("title_anchor", T.StringType()),
    T.StructField("release_date_tag", T.StringType()),
    T.StructField("anchors", T.ArrayType(T.StringType())),
])


def page_fields(html: str | None) -> dict | None:
    """Raw texts and attributes of the elements the crawlers read, first match each."""
    if html is None:
        return None
    doc = parse_html(html)
    out = {f.name: None for f in PAGE_FIELDS.fields}
    if (h2 := doc.find("h2")) is not None:
        out["h2"] = h2.text(strip=True)
    if (rel := doc.find("span", "release")) is not None:
        out["release"] = rel.text(strip=True)
        out["release_raw"] = rel.text(strip=False)
    if (genres := doc.find("span", "genres")) is not None:
        anchors = genres.find_all("a")
        out["genres"] = [a.text(strip=True) for a in anchors]
        out["genres_raw"] = [a.text(strip=False) for a in anchors]
    if (rt := doc.find("span", "runtime")) is not None:
        out["runtime"] = rt.text(strip=True)
        out["runtime_raw"] = rt.text(strip=False)
    if (chart := doc.find("div", "user_score_chart")) is not None:
        out["has_score_chart"] = True
        out["score"] = chart.attrs.get("data-percent")
    if (profile := doc.find("li", "profile")) is not None:
        out["has_profile"] = True
        if (a := profile.find("a")) is not None:
            out["director"] = a.text(strip=True)
            out["director_raw"] = a.text(strip=False)
    if (img := doc.find("img", "poster")) is not None:
        out["image"] = img.attrs.get("src")
    if (ov := doc.find("div", "overview")) is not None:
        out["overview"] = ov.text(strip=True)
    facts = next((s for s in doc.iter() if s.tag == "section"
                  and " ".join(s.classes()) == "facts left_column"), None)
    if facts is not None:
        out["facts"] = [p.text(strip=True) for p in facts.find_all("p")]
    if (title := doc.find("div", "title")) is not None and (a := title.find("a")) is not None:
        out["title_anchor"] = a.text(strip=False)
    tag = next((s for s in doc.iter() if s.tag == "span"
                and " ".join(s.classes()) == "tag release_date"), None)
    if tag is not None:
        out["release_date_tag"] = tag.text(strip=False)
    out["anchors"] = [a.attrs["href"] for a in doc.find_all("a") if "href" in a.attrs]
    return out


@F.arrow_udf(PAGE_FIELDS)
def _parse_pages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    # A few pages at a time leave the task, so its memory hardly grows with its pages.
    kind = to_arrow_type(PAGE_FIELDS)
    for html in batches:
        for i in range(0, len(html), PAGES_AT_ONCE):
            yield pa.array([page_fields(h) or {} for h in html.slice(i, PAGES_AT_ONCE).to_pylist()], kind)


def parse_page(html: Column) -> Column:
    """Struct (PAGE_FIELDS) of one page's raw element texts and attributes."""
    # Otherwise Spark parses a page once more for each filter on the result.
    return _parse_pages.asNondeterministic()(html)


# Labels of the facts section, in the order a paragraph is tried against them.
FACT_LABELS = [("status", "Status"), ("language", "Original Language"),
               ("budget", "Budget"), ("revenue", "Revenue")]

_OUTER_SPACE = r"(?U)^\s+|\s+$"


def py_strip(c: Column) -> Column:
    """Remove leading and trailing white space (Unicode white space included)."""
    return F.regexp_replace(c, _OUTER_SPACE, "")


def labelled_facts(facts: Column, prefix: bool = False) -> list[Column]:
    """Columns status, language, budget, revenue from the facts paragraphs.

    Each paragraph is taken by the first label it contains (or starts with, when
    ``prefix``); its value is the text after the label's first occurrence up to
    any second one, stripped. A later paragraph of the same label wins; a label
    never taken gives null.
    """
    def matches(p: Column, label: str) -> Column:
        return p.startswith(label) if prefix else p.contains(label)

    def taken_by(p: Column) -> Column:
        expr = None
        for _, label in FACT_LABELS:
            expr = (F.when(matches(p, label), F.lit(label)) if expr is None
                    else expr.when(matches(p, label), F.lit(label)))
        return expr

    def label_is(label: str):
        return lambda x: x["label"] == F.lit(label)

    tagged = F.transform(facts, lambda p: F.struct(taken_by(p).alias("label"), p.alias("text")))
    out = []
    for name, label in FACT_LABELS:
        taken = F.filter(tagged, label_is(label))
        value = py_strip(F.split_part(F.element_at(taken, -1)["text"], F.lit(label), F.lit(2)))
        out.append(F.when(F.size(taken) > 0, value).alias(name))
    return out
