"""Resampling, whitening and token files, against brute force and exact round trips."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinelake.llm import resample, token_files, whitening
from cinelake.llm.bpe import vocabulary
from cinelake.session import new_run_folder

WORD_LIST = "red green blue one two three Éa été x1 σίγμα a b c d e f g h".split()


def some_texts(n, seed=3):
    rng = random.Random(seed)
    return [" ".join(rng.choice(WORD_LIST) for _ in range(rng.randrange(0, 60))) for _ in range(n)]


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return len(words), [zlib.crc32(f.encode()) % 10000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def drawn_by_hand(docs, target):
    own, wanted = [Counter(b for t in texts for b in features(t)[1]) for texts in ([t for _, t in docs], target)]
    s, t = sum(own.values()) + 10000, sum(wanted.values()) + 10000
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((own[b] + 1) * t))) for b in range(10000)]
    rows = []
    for i, text in docs:
        n, found = features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = None if i is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        rows.append([i, len(found), weight, score, n])
    able = sorted((r for r in rows if r[0] is not None and r[4] >= 20), key=lambda r: (-r[3], r[0]))
    ranked = [(*r[:4], k + 1 if k < len(able) * 25 // 100 else None) for k, r in enumerate(able)]
    return Counter(ranked + [(*r[:4], None) for r in rows if r[0] is None or r[4] < 20])


def test_drawn_documents(spark, monkeypatch):
    monkeypatch.setattr(resample, "PIVOTS", 3)  # so that the search takes several rounds
    docs = [(i, t) for i, t in enumerate(some_texts(300))] + [(1000, None), (1001, ""), (None, "a b c " * 9)]
    docs += [docs[5]] * 3 + [(2000, "red green " * 5000)]
    target = some_texts(20, seed=9) + [None]
    rows = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("a column of the same name"))
    got = resample.resample(rows, spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert Counter(map(tuple, got)) == drawn_by_hand(docs, target)


def test_lowest_drawn_key_among_repeats(spark):
    values = [(v % 7, v % 3) for v in range(500)]
    rows = spark.createDataFrame(values, "a int, b int")
    for place in (1, 250, 500):
        assert tuple(resample.key_at(rows, F.struct("a", "b"), place)) == sorted(values)[place - 1]


def test_nothing_is_drawn_from_an_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resample.resample(none, none).count() == 0


@pytest.mark.parametrize("width", [1, 3, 24])
def test_spectrum_of_a_growing_set(width):
    rng = np.random.default_rng(width)
    x = rng.integers(-50, 50, (90, width)) * rng.integers(0, 3, width) + 10 ** 6  # some dimensions never vary
    x[40:60] = x[0]
    parts = [whitening.Spectrum.empty(width) for _ in range(3)]
    for i, v in enumerate(x):
        parts[i % 3].add(v)
    whole = parts[0]
    whole.merge(parts[1])
    whole.merge(parts[2])
    scatter = (x - x.mean(axis=0)).T @ (x - x.mean(axis=0))
    scale = max(1.0, np.abs(scatter).max())
    assert np.allclose(whole.vectors.T @ whole.vectors, np.eye(width), atol=1e-10)
    assert np.allclose(whole.vectors * whole.values @ whole.vectors.T / scale, scatter / scale, atol=1e-8)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(5)
    good = (rng.normal(size=(120, 6)) * [3, 2.5, 2, 1, .5, .1]).tolist()
    rows = [(i, v) for i, v in enumerate(good)] + [(900, good[0]), (901, good[0]), (None, good[1]), (902, None), (903, []),
            (904, [None] * 6), (905, [float("nan")] * 6), (906, [float("inf")] * 6), (907, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("n", F.lit("a column of the same name"))
    got = whitening.whiten(table, components=4).toPandas()
    x = np.floor(64 * np.array(good, dtype=np.float32).astype(float)).astype(int) + 10 ** 6
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (x - fit.mean(axis=0)) @ axes / np.sqrt(values)
    assert len(got) == 4 * 123 and (got["n"] == len(fit)).all() and (got["identity_error"] < 1e-9).all()
    for c in range(1, 5):
        one = got[(got["component"] == c) & (got["vec_id"] < 120)].sort_values("vec_id")
        w = want[:, -c]
        assert np.allclose(np.abs(one["whitened"]), np.abs(w)) and abs(one["whitened"] @ w) == pytest.approx(w @ w)
        assert np.allclose(one["explained"], values[-c] / values.sum())
        assert one["deviation"].tolist() == ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_nothing_to_whiten(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0


@pytest.mark.parametrize("n", [1, 2, 255, 257, 5000, 300_001])
def test_coded_ids_come_back(n):
    ids = np.minimum(np.random.default_rng(n).zipf(1.4, n), 50_000)
    table = token_files.Frequencies.of(token_files.scaled(np.bincount(ids)))
    block = token_files.encode_block(ids, table)
    parts = [block[c] for c in ("lanes", "words", "states", "starts", "checksums")]
    assert (token_files.decode_block(n, *parts, table) == ids).all()
    parts[-1] = [c ^ 1 for c in parts[-1]]
    with pytest.raises(ValueError, match="damaged"):
        token_files.decode_block(n, *parts, table)


def test_token_files_hold_every_document(spark):
    texts = some_texts(400) + ["", None, "<|endoftext|> it's  two\n\n lines ", "word " * 30_000, "日本語 🙂​"]
    docs = [(7 * i % 1009 - 3, t) for i, t in enumerate(texts)] + [(None, "no id"), (11, "same id"), (11, "same id")]
    rows = spark.createDataFrame(docs, "doc_id long, text string").withColumn("ids", F.lit("a column of the same name"))
    folder = new_run_folder(spark, "test-tokens")
    token_files.write_tokens(rows, folder)
    got = sorted(token_files.read_ids(spark, folder).collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = lambda t: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], dtype="<u4").tobytes()
    assert Counter((r.doc_id, bytes(r.ids)) for r in got) == Counter((i, ids(t)) for i, t in docs)
    known = [r.doc_id for r in got if r.doc_id is not None]
    assert known == sorted(known) and got[0].doc_id is None
    assert [r.start for r in got] == [sum(len(r.ids) // 4 for r in got[:i]) for i in range(len(got))]


def test_run_of_several_blocks(monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 1000)
    packed = [np.random.default_rng(i).integers(0, 300, i * 37 + 1).astype("<u4").tobytes() for i in range(40)]
    row = token_files.encode_run(0, 0, list(range(40)), packed)
    ids, ends = token_files.decode_run(row)
    assert len(row["blocks"]) == -(-len(ids) // 1000) and ids.tobytes() == b"".join(packed) and len(ends) == 40


def test_known_words_are_given_up(monkeypatch):
    monkeypatch.setattr(token_files, "KNOWN_BYTES", 2000)
    encoder = token_files.WordEncoder(vocabulary())
    for text in some_texts(50):
        assert encoder.encode([text, None]) == [np.array(encoder.tokenizer.encode(text).ids, dtype="<u4").tobytes(), b""]
    assert len(encoder.known) < len(WORD_LIST)


def test_new_words_are_encoded_together(monkeypatch):
    encoder, calls = token_files.WordEncoder(vocabulary()), []
    one_by_one = encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda texts: calls.extend(texts) or one_by_one(texts))
    texts = some_texts(50) + [" Straße naïve 日本 語 it's 12 x_y  two \n", " a" * 9]
    assert encoder.encode(texts) == [np.array(encoder.tokenizer.encode(t, add_special_tokens=False).ids, dtype="<u4").tobytes() for t in texts]
    assert not [w for w in calls if w[:1] == " " and w[1:].isalpha()]
    rng = random.Random(4)
    odd = ["".join(rng.choice([" ", " ", "\n", "\t", "\u00a0", "\u3000", "\x1c", "\x85", "a", "b's", "'", "7", "é", "!", "<|endoftext|>"][:rng.choice([2, 9, 14, 15])]) for _ in range(rng.randrange(12))) for _ in range(5000)]
    assert encoder.encode(odd) == [np.array(encoder.tokenizer.encode(t, add_special_tokens=False).ids, dtype="<u4").tobytes() for t in odd]
    assert token_files.word_encoder(vocabulary()) is token_files.word_encoder(vocabulary())


def test_many_new_words_are_encoded_in_short_texts(monkeypatch):
    encoder, calls = token_files.WordEncoder(vocabulary()), []
    encode = encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda texts: calls.extend(texts) or encode(texts))
    text = " ".join(f"word{i}" for i in range(5000))
    want = np.array(encoder.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
    assert encoder.encode([text, text + "  ", None])[::2] == [want, b""]
    assert sum(len(t.split()) for t in calls) <= 5010 and max(len(t.split()) for t in calls) == token_files.WORDS_AT_ONCE
    assert encoder.encode([]) == []


def test_token_files_of_an_empty_table(spark):
    folder = new_run_folder(spark, "test-no-tokens")
    token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), folder)
    assert token_files.read_ids(spark, folder).count() == 0
