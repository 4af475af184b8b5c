"""Periodic runs, vector search and importance resampling against plain versions on made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from bidlens.llm import vector_search as V
from bidlens.llm.importance_sampling import drawn_documents, resample, windows, word_splitter
from bidlens.llm.periodic_runs import chunk_runs, lyndon_lengths, periodic_runs, run_report


def _lyndon(codes):
    def longest(i):
        return max(j - i for j in range(i + 1, len(codes) + 1) if all(codes[i:j] < codes[k:j] for k in range(i + 1, j)))

    return [longest(i) for i in range(len(codes))]


def test_lyndon_words_match_their_definition():
    rng = random.Random(3)
    for _ in range(500):
        codes = [rng.randrange(rng.choice([1, 2, 3, 6])) for _ in range(rng.randrange(20))]
        assert lyndon_lengths(np.array(codes, np.int64)).tolist() == _lyndon(codes)


def _runs(words, shortest, repeats):
    found = {}
    for q in range(1, len(words) // repeats + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end > start and end - start + q >= max(shortest, repeats * q):
                found.setdefault((start, end - start + q), q)
            start = end + 1
    return sorted((a, n, q) for (a, n), q in found.items())


@pytest.mark.parametrize("shortest, repeats", [(2, 2), (6, 3), (24, 3), (9, 4)])
def test_runs_match_a_search_for_every_period(shortest, repeats):
    rng = random.Random(shortest)
    for _ in range(500):
        words = []
        for _ in range(rng.randrange(5)):
            unit = [b"%d" % rng.randrange(rng.choice([2, 3, 9])) for _ in range(rng.randrange(1, 7))]
            words += (unit * 7)[: rng.randrange(7 * len(unit))]
        documents = [words, words[::-1], [], words[2:]]
        assert chunk_runs(documents, shortest, repeats) == [_runs(d, shortest, repeats) for d in documents]


def test_run_report_on_odd_rows(spark):
    long = " ".join(["sold again"] * 400_000)  # more than one block of text
    texts = [None, "", " \n", "a b c", "x\ty " * 12 + "end", "z " * 30, long]
    # ``runs`` and ``best`` are names that the operator uses itself.
    docs = spark.createDataFrame([(i, t, 1, "b") for i, t in enumerate(texts)] + [(None, "z " * 30, 1, "b")], "doc_id long, text string, runs int, best string")
    rows = {r.doc_id: r for r in run_report(docs).collect()}
    assert [rows[i].n_runs for i in range(7)] == [0, 0, 0, 0, 1, 1, 1] and rows[None].n_runs == 1
    assert rows[6][2:6] == (0, 800_000, 2, 400_000_000) and rows[0][2:6] == (None,) * 4
    assert rows[0].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert {r.doc_id: r.text for r in periodic_runs(docs).where("doc_id in (3, 4, 6)").collect()} == {3: "a b c", 4: "x y end", 6: "sold again"}
    assert run_report(docs.limit(0)).count() == 0


def _nearest(rows, queries, k):
    def cosine(a, b):
        a, b = np.array(a, float), np.array(b, float)
        return float((a * b).sum() / (np.sqrt((a * a).sum()) * np.sqrt((b * b).sum())))

    out = []
    for q, vector in queries:
        scored = sorted((-cosine(vector, v), i) for i, v in rows if i != q)[:k]
        out += [(q, n, i, pytest.approx(-s, abs=1e-12)) for n, (s, i) in enumerate(scored, 1)]
    return out


def test_search_visits_enough_leaves_and_cuts_busy_ones(spark, monkeypatch):
    monkeypatch.setattr(V, "LEAF_ROWS", 20)
    monkeypatch.setattr(V, "TILE_ROWS", 50)
    monkeypatch.setattr(V, "TILE_QUERIES", 7)
    rng = np.random.default_rng(5)
    groups = rng.normal(size=(12, 8))
    rows = [(i, (groups[i % 12] + 0.2 * rng.normal(size=8)).tolist()) for i in range(600)]
    rows += [(600 + i, rows[3][1]) for i in range(300)]  # a third of all rows are copies of one vector
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    asked = [r for r in rows if r[0] % 9 == 0]
    want = _nearest(rows, asked, 5)
    got = sorted(tuple(r) for r in V.nearest(table, table.where("vec_id % 9 = 0")).collect())
    assert [g[:2] for g in got] == [w[:2] for w in want]
    assert len({(g[0], g[2]) for g in got} & {(w[0], w[2]) for w in want}) >= 0.9 * len(want)
    assert sorted(tuple(r) for r in V.nearest(table, table.where("vec_id % 9 = 0"), recall=1.0).where("query_id = 603").collect()) == [w for w in want if w[0] == 603]


def test_search_leaves_out_unusable_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.1]), (2, [0.0, 0.0]), (3, None), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [None, 1.0]), (7, []), (8, [1.0]), (9, [-1.0, 0.0]), (None, [1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    usable = [r for r in rows if r[0] in (0, 1, 9)]
    assert sorted(tuple(r) for r in V.nearest(table, table).collect()) == _nearest(usable, usable, 5)
    assert V.nearest(table.limit(0), table.limit(0)).count() == 0


def test_resampling_matches_a_plain_version(spark):
    rng = random.Random(9)
    words = "Bid lot-sale price hammer buyer's vase clock Œuvre naïve 12 of the and".split()
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 25, 60]))) for _ in range(80)] + [None, "", "...", "vase " * 900_000]
    target = ["the hammer price of the clock", None, "buyer of 12 lots"]
    cut = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def features(text):
        own = cut.findall((text or "").encode().lower().decode())
        return len(own), [crc32(f.encode()) % 10_000 for f in [*own, *map(" ".join, zip(own, own[1:]))]]

    found, wanted = [features(t) for t in texts], [features(t) for t in target]
    s, t = (Counter(b for _, own in side for b in own) for side in (found, wanted))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in range(10_000)]
    rows = []
    for doc_id, (n, own) in enumerate(found):
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        noise = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((n, doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 2**32)))))
    able = sorted((r for r in rows if r[0] >= 20), key=lambda r: (-r[4], r[1]))
    rank = {r[1]: n for n, r in enumerate(able[: 25 * len(able) // 100], 1)}
    docs = spark.createDataFrame([(i, x, 0, 0.5) for i, x in enumerate(texts)], "doc_id long, text string, rank int, score double")
    benchmark = spark.createDataFrame([(x,) for x in target], "text string")
    got = sorted(tuple(r) for r in resample(docs, benchmark).collect())
    assert got == [(*r[1:], rank.get(r[1])) for r in rows] and rank
    drawn = drawn_documents(docs, benchmark)
    assert drawn.columns == docs.columns and {r.doc_id for r in drawn.select("doc_id").collect()} == set(rank)
    assert resample(docs.limit(0), benchmark).count() == 0 and resample(docs, benchmark.limit(0)).count() == len(texts)


def test_windows_tell_where_they_stand():
    text = "old vase, sold"
    found = list(windows(word_splitter().pre_tokenize_str(text), 2))
    assert [text[a:b] for a, b, _ in found] == ["old", "vase", "sold", "old vase", "vase, sold"]
    assert found[-1][2] == crc32(b"vase sold")
