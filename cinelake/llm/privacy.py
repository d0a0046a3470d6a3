"""Personal data in documents: recognised forms, and terms that give people away.

E-mail addresses, IP addresses, card and phone numbers are found by form. From
the words that stand near each such value, over the whole corpus, follows how
strongly a term points to it: a term that mostly occurs with one value, in
several different contexts, discloses it as the value itself would, and is
generalised too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.arrays import let, plain_words, running
from cinelake.session import materialize

#: Matches start where a run starts or the last match ended, which keeps long runs linear.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone", "term")
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
SPAN = "array<struct<start:int,kind:int,end:int,value:string>>"

CONTEXT_CHARS = 80
TERM = r"(?<=\s)\p{L}{3,}+(?=[\s.,;:!?])"
MIN_CONTEXTS = 3
MIN_SHARE = 0.5
MIN_BITS = 3.0


def luhn(digits: Column) -> Column:
    """Whether the digits pass the Luhn check."""
    place = lambda d, i: F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: place(d.try_cast("int"), i))
    return F.aggregate(values, F.lit(0), lambda total, v: total + F.coalesce(v, F.lit(0))) % 10 == 0


def found(text: Column, pattern: Column | str, kind: str) -> Column:
    """All matches as spans in code points. The text between matches gives their places."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    number = F.lit(KINDS.index(kind))

    def placed(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values))
        steps = F.zip_with(gaps, values, lambda gap, value: F.length(gap) + F.length(value))
        span = lambda value, end: F.struct((end - F.length(value)).alias("start"), number.alias("kind"), end.alias("end"), value.alias("value"))
        return F.zip_with(values, running(steps, lambda a, b: a + b), span)

    return let(F.regexp_extract_all(text, pattern, F.lit(0)), placed)


def base_spans(text: Column) -> Column:
    """Spans of the four forms. Texts without an @, a digit or a + are not searched further."""
    none = F.array().cast(SPAN)
    digits = lambda s: F.regexp_replace(s["value"], "[^0-9]", "")
    card = lambda s: F.when(F.length(digits(s)).between(12, 19), luhn(digits(s))).otherwise(False)
    emails = F.when(F.contains(text, F.lit("@")), found(text, EMAIL, "email")).otherwise(none)
    ips = F.filter(found(text, IP, "ip"), lambda s: s["value"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
    cards = F.filter(found(text, CARD, "card"), card)
    phones = F.when(F.contains(text, F.lit("+")), F.filter(
        found(text, PHONE, "phone"), lambda s: F.length(digits(s)).between(9, 15))).otherwise(none)
    numbers = F.when(text.rlike("[0-9]"), F.concat(ips, cards)).otherwise(none)
    return F.sort_array(F.concat(emails, numbers, phones))


def telling_terms(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_key, terms)``: the terms in each document that disclose a
    personal value, given documents with ``spans``. Copies of a text count once."""
    near = lambda s: F.concat(F.substring(F.col("text"), F.greatest(s["start"] - CONTEXT_CHARS + 1, F.lit(1)), F.least(s["start"], F.lit(CONTEXT_CHARS))),
                              F.lit(" | "), F.substring(F.col("text"), s["end"] + 1, F.lit(CONTEXT_CHARS)))
    values = docs.where(F.size("spans") > 0).select(F.explode("spans").alias("s"), "text").select(
        F.xxhash64("s.value").alias("value"), F.lower(near(F.col("s"))).alias("context"))
    places = values.select("value", F.xxhash64("context").alias("context"), F.array_distinct(F.regexp_extract_all("context", F.lit(TERM), F.lit(0))).alias("terms")).distinct()
    together = places.select("value", F.explode("terms").alias("term")).groupBy("term", "value").agg(F.count(F.lit(1)).alias("together"))
    together = together.where(F.col("together") >= MIN_CONTEXTS)
    words = F.array_distinct(F.filter(plain_words(F.col("text")), lambda w: F.length(w) >= 3))
    # Words are counted over one copy of each text, as hashes: most are dropped before anything is joined.
    copies = docs.select("text_key", F.transform(words, lambda w: F.xxhash64(w)).alias("words")).groupBy("text_key").agg(F.any_value("words").alias("words"))
    spread = copies.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("texts"))
    usual = places.groupBy("value").agg(F.count(F.lit(1)).alias("contexts"))
    share = F.col("together") / F.greatest("texts", "together")
    telling = together.join(spread, F.xxhash64("term") == F.col("word")).where(share >= MIN_SHARE).join(usual, "value").where(
        F.log2(share * F.lit(docs.select("text_key").distinct().count()) / F.col("contexts")) >= MIN_BITS)
    telling = materialize(telling.select("term").distinct())
    return docs.select("doc_id", "text_key", F.explode(words).alias("term")).join(telling, "term").groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set("term")).alias("terms"))


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row as ``row``, with ``spans``: start, kind (place in ``KINDS``), end
    (exclusive) and value, by start and kind, in code points of the text.

    Null and empty texts have none. Matches of different kinds may overlap. Equal
    rows get equal spans; an empty table stays empty; any columns may come along.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")).select(
        "row", F.col(f"row.{doc_id}").alias("doc_id"), F.coalesce(F.col(f"row.{text}"), F.lit("")).alias("text"))
    rows = rows.withColumn("text_key", F.xxhash64(F.col(f"row.{text}"))).withColumn("spans", base_spans(F.col("text")))
    terms = materialize(telling_terms(rows.drop("row"))).alias("t")
    both = rows.alias("r").join(terms, F.expr("r.text_key = t.text_key and r.doc_id <=> t.doc_id"), "left")
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("terms", "|"), F.lit(r")(?!\p{L})"))
    more = F.when(F.col("terms").isNull(), F.array().cast(SPAN)).otherwise(found(F.col("text"), pattern, "term"))
    return both.select("row", "text", F.sort_array(F.concat("spans", more)).alias("spans"))


def redact(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind, such as
    ``[EMAIL]``; overlapping spans become one. Null texts stay null."""
    kinds = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])

    def merged(reach: Column) -> Column:
        """Spans that start where all before have ended, each up to the start of the next such one."""
        heads = F.filter(F.transform("spans", lambda s, i: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), i.alias("at"))),
                         lambda s: s["start"] >= F.coalesce(F.get(reach, s["at"] - 1), F.lit(0)))
        last = lambda h, i: F.coalesce(F.get(h, i + 1)["at"], F.size("spans")) - 1
        return let(heads, lambda h: F.transform(h, lambda s, i: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), F.get(reach, last(h, i)).alias("end"))))

    def replaced(spans: Column) -> Column:
        before = lambda i: F.coalesce(F.get(spans, i - 1)["end"], F.lit(0))
        parts = F.transform(spans, lambda s, i: F.concat(F.substring(F.col("text"), before(i) + 1, s["start"] - before(i)), F.get(kinds, s["kind"])))
        return F.concat(F.array_join(parts, ""), F.substring(F.col("text"), F.element_at(spans, -1)["end"] + 1, F.length("text")))

    clean = F.when(F.size("spans") == 0, F.col(f"row.{text}")).otherwise(
        let(let(running(F.transform("spans", lambda s: s["end"]), lambda a, b: F.greatest(a, b)), merged), replaced))
    return find_personal_data(docs, doc_id, text).select(*[(clean if c == text else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
