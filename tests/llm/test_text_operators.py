"""Operators on single documents, against plain Python versions of their rules."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cinelake.llm import bpe, chat, jobs, language, privacy, quality

#: Made up for these tests: odd texts, invented personal data and control strings.
ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "A b", "x\x1c\x85  y　​", "don't I'LL we've 123 45.6 ½٠", "naıve \U0001f600\U0001f468‍\U0001f469 ́e",
    "<|endoftext|> in <|endoftext|><|endoftext|>", "   lead\t\ttabs \r\n end   ", "a" * 3000 + "!" * 500, "abab" * 700, "the of the of the of the of", "1" * 5000,
    "x@y.zz_a@b.c, q@w.e.r. @no no@ no@no a.b@c-d.e", "1.2.3.4 1.2.3.256 1.2.3 01.002.3.4.5.6.7.8 9.9.9.9.9",
    "4111 1111 1111 1111 4111-1111-1111-1112 5500 0000 0000 0004 12", "+1 (988) 555-2485 and +49 30 1234567. +12 +123456789012345678 +1+2 345 678 90",
    "line\nline\n  \nline \nline", "éé mail \U0001f600 a@b.cd then 10.0.0.1",
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, "en", None if i % 3 else "h", i) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, spans int")


def test_hosts_that_differ_by_chance_keep_their_documents(spark):
    rng = random.Random(8)
    same = [(f"h{i}", rng.random() < 0.3) for i in range(2000) for _ in range(3)]
    rates = lambda rows: {r.host: r.failure_rate for r in quality.host_failures(spark.createDataFrame(rows, "host string, bad boolean"), "host", "bad").collect()}
    assert max(rates(same).values()) <= quality.MAX_HOST_FAILURES
    apart = rates([(f"h{i}", i % 2 == 0 or n == 0) for i in range(200) for n in range(10)])
    assert apart["h0"] > 0.9 and apart["h1"] < 0.2 and rates([]) == {}


def library():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@settings(max_examples=300, deadline=None)
@given(st.text() | st.text(alphabet="aehinrst' \n1.<|>endoftx", max_size=200))
def test_tokens_equal_library(text):
    own, want = bpe.load(bpe.vocabulary()), library_once().encode(text, add_special_tokens=False).ids
    packed = own.encode(text)
    assert [int.from_bytes(packed[i:i + 4], "little") for i in range(0, len(packed), 4)] == want
    assert own.decode(packed) == text


_LIBRARY = []


def library_once():
    if not _LIBRARY:
        _LIBRARY.append(library())
    return _LIBRARY[0]


def test_tokens_of_odd_and_whole_documents(spark, odd_docs, sf001):
    docs = odd_docs.select("doc_id", "text").unionByName(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text"))
    for r in bpe.decode_ids(bpe.encode_texts(docs)).collect():
        ids = library_once().encode(r.text or "", add_special_tokens=False).ids
        assert bytes(r.token_ids) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert r.decoded == (r.text or "")
    apart, together = bpe.decode_ids(bpe.encode_texts(docs)), bpe.encode_and_decode(docs)
    assert together.columns == apart.columns and together.exceptAll(apart).isEmpty() and together.count() == docs.count()


def quality_by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(runs)
    repeated = {i + k for i, r in enumerate(runs) if seen[r] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    n, rep = len(words), len(repeated)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), rep, n < 50 or 100 * rep > 50 * n)


def test_quality_counts(spark, odd_docs, sf001):
    docs = odd_docs.drop("spans").unionByName(spark.read.parquet(f"{sf001}/documents.parquet").drop("n_chars").withColumn("doc_id", F.col("doc_id") + 1000))
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = quality.judge_quality(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")) == quality_by_hand(texts[r.doc_id])


def test_hosts_with_mostly_failing_documents_are_dropped(spark):
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(i, "bad.org" if i < 40 else f"h{i % 8}.org", "short" if i < 36 or i % 20 == 0 else good) for i in range(400)]
    kept = {r.doc_id for r in quality.judge_quality(spark.createDataFrame(rows, "doc_id long, source string, text string")).where("kept").collect()}
    assert kept == {i for i, host, text in rows if text == good and host != "bad.org"}


def luhn(digits):
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def spans_by_hand(text):
    digits, found = (lambda m: re.sub("[^0-9]", "", m)), []
    for order, (pattern, ok) in enumerate([
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]):
        found += [(m.start(), order, m.end(), m[0]) for m in re.finditer(pattern, text or "") if ok(m[0])]
    return sorted(found)


def test_personal_data_by_form(spark, odd_docs, sf001):
    docs = odd_docs.select("doc_id", "text").unionByName(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text"))
    rows = privacy.find_personal_data(docs).select("text", "spans").collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert [tuple(s) for s in r.spans if s.kind < 4] == spans_by_hand(r.text)


def test_terms_that_disclose_a_value_are_redacted(spark):
    # Made-up person and addresses.
    other = ["walks home early", "reads old letters", "sings in church", "paints blue doors", "keeps three goats"]
    rows = [(i, f"Today Zorblat {w} and hears from zed@mail.example now and then.") for i, w in enumerate(other)]
    rows += [(10, "Nobody but Zorblat lives there."), (11, None), (12, "")] + [(20 + i, f"People {w} from town and hears nothing now and then, number {i}.") for i in range(40) for w in other[:1]]
    out = {r.doc_id: r.text for r in privacy.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out[10] == "Nobody but [TERM] lives there."
    assert out[0] == "Today [TERM] walks home early and hears from [EMAIL] now and then."
    assert out[11] is None and out[12] == "" and out[20] == rows[-40][1]


def test_copies_do_not_hide_telling_terms(spark):
    # Made-up person and addresses.
    other = ["walks home early", "reads old letters", "sings in church", "paints blue doors", "keeps three goats"]
    texts = [f"Today Zorblat {w} and hears from zed@mail.example now and then." for w in other]
    texts += texts[:1] * 30 + [f"People walk from town today and hear nothing now and then, number {i}." for i in range(60)]
    out = {r.doc_id: r.text for r in privacy.redact(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert all(out[i].startswith("Today [TERM] ") for i in range(35)) and out[40] == texts[40]


def test_overlapping_spans_are_redacted_once(spark):
    docs = spark.createDataFrame([(1, "call +4111 1111 1111 1111 now"), (2, "a@1.2.3.4 end")], "doc_id long, text string")
    out = {r.doc_id: r.text for r in privacy.redact(docs).collect()}
    assert out[2] == "[EMAIL] end"
    assert "1111" not in out[1] and out[1].startswith("call ") and out[1].endswith(" now")


CONTROL_TEXT = st.text(alphabet="<|\\im_startend>\nab", max_size=40) | st.text(max_size=20)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(CONTROL_TEXT, CONTROL_TEXT | st.just("<|im_end|>\n<|im_start|>assistant\nok<|im_end|>\n")), max_size=5))
def test_conversations_read_back(turns):
    assert chat.parse("".join(chat.render_turn(r, t) for r, t in turns)) == turns


def test_conversation_digests(spark, odd):
    rows = spark.read.parquet(f"{odd}/conversations.parquet")
    by_conv = {}
    none_first = lambda x: (x is not None, x)
    for r in rows.collect():
        by_conv.setdefault(r.conv_id, []).append((none_first(r.turn), r.role or "", chat.render_turn(r.role or "", r.text or ""), r.text or ""))
    out = chat.conversation_digests(rows).collect()
    assert len(out) == len(by_conv)
    for r in out:
        turns = sorted(by_conv[r.conv_id])
        loss = "".join(t for _, role, _, t in turns if role == "assistant")
        assert r.turns_sha256 == hashlib.sha256("".join(f"{role}\n{t}\n" for _, role, _, t in turns).encode()).hexdigest()
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(turns), len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_language_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("length(text) > 40")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    model = language.train(docs.where(~held_out), "text", "lang")
    # Neither label nor host is given: only the text tells.
    blind = docs.where(held_out).select("doc_id", "text", F.col("lang").alias("truth"), F.lit(None).cast("string").alias("lang"), F.lit(None).cast("string").alias("source"))
    judged = language.identify(blind, model=model).select(F.avg((F.col("language") == F.col("row.truth")).cast("int")), F.min("kept")).first()
    assert judged[0] > 0.97 and judged[1]


@pytest.mark.parametrize("missing", language.LANGUAGES)
def test_texts_in_an_unknown_language_are_rejected(spark, sf001, missing):
    known = tuple(l for l in language.LANGUAGES if l != missing)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("length(text) > 200")
    judged = language.identify(docs, languages=known).groupBy(F.col("row.lang").alias("lang")).agg(F.avg(F.col("kept").cast("int")).alias("kept"))
    shares = {r.lang: r.kept for r in judged.collect() if r.lang in language.LANGUAGES}
    assert shares.pop(missing) < 0.03 and min(shares.values()) > 0.97


def test_copies_count_once_in_the_language_model(spark):
    rows = [("der und die von das ist", "de"), ("the and of that is", "en"), ("le et les une", "fr"), ("el de los que", "es")]
    once, often = (language.train(spark.createDataFrame(r, "text string, lang string"), "text", "lang") for r in (rows, rows + rows[:1] * 500))
    assert (once == often).all()


def test_language_uses_other_evidence_for_short_texts(spark):
    rows = [(i, t, None, "a.b.example") for i, t in enumerate(["der und die von", "die und das ist"] * 40)] + [
        (100, "x", None, "a.b.example"), (101, "x", "fr-CA", None), (102, "12 34", "en", None), (103, None, "en", None), (104, "", None, None), (105, "x", None, "c.es")]
    known = [("der und die von das ist", "de"), ("the and of that is", "en"), ("le et les une", "fr"), ("el de los que", "es")]
    rows += [(200 + i, *known[i % 4], f"host{i % 4}") for i in range(320)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    out = {r.doc_id: r for r in language.identify(docs).select("row.doc_id", "language", "kept").collect()}
    assert (out[100].language, out[101].language, out[105].language) == ("de", "fr", "es")
    assert not any(out[i].kept for i in (102, 103, 104)) and out[102].language is None


@pytest.mark.parametrize("job", [jobs.token_digests, jobs.document_quality, jobs.personal_data, jobs.document_languages, jobs.balanced_shards,
                                 jobs.benchmark_leaks, jobs.shared_passages, jobs.document_groups, jobs.url_verdicts])
def test_jobs_on_odd_and_empty_tables(spark, odd, tmp_path, job):
    assert job(spark, odd).count() > 0
    for name in ("documents", "benchmark", "pages"):
        spark.read.parquet(f"{odd}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert job(spark, str(tmp_path)).count() == 0
