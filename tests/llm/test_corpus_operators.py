"""Duplicate removal, decontamination, sharding, quality and language models on small made-up corpora."""

import hashlib
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from bidlens.llm import language_model as LM
from bidlens.llm.decontaminate import drop_leaks, find_leaks
from bidlens.llm.quadratic_classifier import classify, fit, keep_good
from bidlens.llm.quality_rules import apply_rules, grow
from bidlens.llm.sharding import assign_shards, propagate
from bidlens.llm.simhash import group_near_copies, keep_one_of_each_group
from bidlens.llm.suffix_dedup import removal_report, remove_repeats
from bidlens.llm.text_stats import COUNTS, chunk_counts, document_stats

WORDS = "bid lot sale price hammer buyer seller estate vase clock silver paper oak chair the of and to in a".split()


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(7)
    prose = [" ".join(rng.choices(WORDS, k=rng.choice([3, 60, 200]))).capitalize() + "." for _ in range(80)]
    rows = [(i, t) for i, t in enumerate(prose)]
    rows += [(100 + i, prose[1]) for i in range(30)] + [(140, prose[2] + " extra"), (141, None), (142, ""), (143, ""), (None, prose[3]), (5, prose[5]), (5, "other text")]
    # ``root``, ``component_id`` and ``n`` are names that the operators use themselves.
    return spark.createDataFrame([(d, t, "x", 1, 2, len(t or "")) for d, t in rows], "doc_id long, text string, root string, component_id int, n int, n_chars int")


def _groups(rows, length=3, most=3):
    prints = []
    for r in rows:
        words = (r.text or "").encode().lower().split()
        runs = [b" ".join(words[i : i + length]) for i in range(max(1, len(words) - length + 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(x, 42) for x in runs]
        prints.append(sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes)) if hashes else 0)
    group = list(range(len(rows)))
    for _ in rows:
        new = [min(group[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= most) for i in range(len(rows))]
        if new == group:
            break
        group = new
    return prints, group


def test_near_copies_match_brute_force(docs):
    rows = docs.collect()
    prints, group = _groups(rows)
    least = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None) for g in set(group)}
    want = Counter((r.doc_id, f"{p:016x}", least[g]) for r, p, g in zip(rows, prints, group))
    assert Counter(tuple(r) for r in group_near_copies(docs).collect()) == want
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))


def _removed(texts, length):
    places = {}
    for k, t in enumerate(texts):
        for p in range(len(t) - length + 1):
            places.setdefault(t[p : p + length], []).append((k, p))
    gone = [np.zeros(len(t), bool) for t in texts]
    for at in places.values():
        for k, p in at if len(at) > 1 else ():
            gone[k][p : p + length] = True
    return gone


@pytest.mark.parametrize("length", [7, 12, 40])
def test_repeated_strings_match_brute_force(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices(["ab", "ba", "aa", "abab", "c"], k=rng.choice([0, 3, 20, 60]))) for _ in range(40)]
    texts += [None, "", "a" * 50, "a" * 50, "abc" * 40, "é" * 30]
    data = [(t or "").encode() for t in texts]
    want = []
    for k, (t, gone) in enumerate(zip(data, _removed(data, length))):
        kept = bytes(np.frombuffer(t, np.uint8)[~gone])
        want.append((k, len(t), int(gone.sum()), int((np.diff(np.append(0, gone)) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(tuple(r) for r in removal_report(table, length).collect()) == want
    left = {r.doc_id: r.text for r in remove_repeats(table, length).collect()}
    assert 43 not in left and 40 in left and all(len(left[k].encode()) <= n - gone for k, n, gone, *_ in want if k in left and left[k])


@pytest.mark.parametrize("length", [5, 12])
def test_repeated_words_match_brute_force(spark, length):
    rng = random.Random(length)
    texts = [" ".join(rng.choices(["a b", "b a", "a a", "a b a b", "cé"], k=rng.choice([0, 3, 15, 40]))) for _ in range(40)]
    texts += [None, "", " \n", "x y " * 9, " x y\n" * 9, "only these words stand here once and never again in any other text"]
    data = [tuple((t or "").split()) for t in texts]
    want = [[w for w, g in zip(t, gone) if not g] for t, gone in zip(data, _removed(data, length))]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {r.doc_id: r.text for r in remove_repeats(table, length, words=True).collect()}
    assert [(left.get(k) or "").split() for k in range(len(texts))] == want
    assert 43 not in left and 44 not in left and left[45] == texts[45] and left[42] == texts[42]


def test_leaks_need_matching_slots(spark):
    items = [(1, "If John Smith buys 12 apples for 3 dollars each and then Mary buys 12 more apples, how much does he pay?"), (2, None), (3, "yes"), (4, "what is the tallest building here")]
    same = "If Tom Jones buys 15 apples for 4 dollars each and then Anna buys {} more apples, how much does he pay?"
    texts = ["Q: " + same.format(15), same.format(16), items[0][1].upper(), None, "", "yes yes", "so what is the tallest\nbuilding here? ok"]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted((r.doc_id, r.item_id, r.reworded) for r in find_leaks(table, benchmark).collect()) == [(0, 1, True), (2, 1, False), (6, 4, False)]
    assert sorted(r.doc_id for r in drop_leaks(table, benchmark).collect()) == [1, 3, 4, 5]
    assert drop_leaks(table, benchmark.limit(0)).count() == len(texts)


def test_exact_copies_of_numbers_and_titles_are_leaks(spark):
    numbers = "Sort these numbers: 12 7 45 33 18 92 4 61 27 50 38 16 9."
    title = "Which Famous Painter Of The Dutch Golden Age Made The Night Watch In Old Amsterdam City?"
    benchmark = spark.createDataFrame([(1, numbers), (2, title)], "item_id long, text string")
    other = "Sort these numbers: 13 8 46 34 19 93 5 62 28 51 39 17 10."
    table = spark.createDataFrame(list(enumerate([f"Task. {numbers} Go on.", f"Quiz: {title}", other])), "doc_id long, text string")
    assert sorted((r.doc_id, r.item_id, r.reworded) for r in find_leaks(table, benchmark).collect()) == [(0, 1, False), (1, 2, False)]


def test_names_at_the_start_of_sentences_are_replaced(spark):
    benchmark = spark.createDataFrame([(1, "Tom has 3 apples. Sara has 5 apples. Ben has 4. How many in all?")], "item_id long, text string")
    texts = [
        "Anna has 7 apples. Otto has 2 apples. Mia has 9. How many in all?",
        "Today Anna has 7 apples. Otto has 2 apples. Mia has 9. How many in all?",
        "Anna has 7 apples. Anna has 2 apples. Mia has 9. How many in all?",
        "Tom has 3 apples. Sara has 5 apples. Ben has 4. How many in all?",
    ]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted((r.doc_id, r.reworded, r.n_windows) for r in find_leaks(table, benchmark).collect())
    assert [f[:2] for f in found] == [(0, True), (1, True), (3, False)]
    assert found[-1][2] == 15 - 10 + 1


def test_shards_are_even_and_keep_copies_together(docs):
    rows = assign_shards(docs, shards=4).collect()
    by_shard = Counter(r.shard for r in rows)
    assert len(rows) == docs.count() and max(by_shard.values()) - min(by_shard.values()) <= 1
    for shard, n in by_shard.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    assert assign_shards(docs.limit(0)).count() == 0


def test_groups_that_fit_into_a_shard_stay_whole(spark):
    # 16,000 rows in 16 shards of 1,000: one group needs three shards, all others fit into one.
    groups = {"a": 2500, "b": 900, "c": 600, "d": 400, "e": 100, "f": 20} | {f"small {i}": 2 + i % 9 for i in range(1000)}
    texts = [t for t, n in groups.items() for _ in range(n)]
    texts += [f"single {i}" for i in range(16_000 - len(texts))]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    places, slots = {}, {}
    for r in assign_shards(table).collect():
        places.setdefault(texts[r.doc_id], set()).add(r.shard)
        slots.setdefault(r.shard, []).append(r.slot)
    assert {t: len(places[t]) for t in groups} == {t: 3 if t == "a" else 1 for t in groups}
    assert [sorted(slots[s]) for s in range(16)] == [list(range(1000))] * 16


def test_small_tables_keep_copies_together(spark):
    texts = [t for k in range(20) for t in [f"copy {k}"] * (2 + k % 3)] + [f"single {k}" for k in range(100)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    places = {}
    for r in assign_shards(table).collect():
        places.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert {len(p) for p in places.values()} == {1}


def test_rounds_cut_fewer_links_and_respect_the_room(spark):
    rng = random.Random(3)
    groups = {k: rng.choice([2, 5, 40, 300]) for k in range(200)}
    votes = Counter((k, rng.randrange(4)) for k, n in groups.items() for _ in range(n))
    table = spark.createDataFrame([(k, 1, s, n) for (k, s), n in votes.items()], "text_hash long, size long, shard long, n long")
    spread = [len(votes)]
    for turn in range(3):
        table = propagate(table, [sum(groups.values()) // 4 + 400] * 4, turn)
        rows = table.collect()
        held = Counter()
        for r in rows:
            held[r.text_hash] += r.n
        assert held == groups
        spread.append(len(rows))
    assert spread == sorted(spread, reverse=True) and spread[-1] < 1.3 * len(groups)


def test_counts_of_a_text():
    text = "A b\n\nlot of #1 lots\nA b\n  \nA b " + "one two three four five six seven eight " * 2
    row = dict(zip(COUNTS, chunk_counts([b"", text.encode()])[1].tolist()))
    assert (row["n_words"], row["n_dup_lines"], row["n_symbols"], row["n_repeat_words"]) == (26, 1, 1, 16)
    assert row["word_chars"] == sum(map(len, text.split())) and not chunk_counts([b""]).any()


def test_quality_models_tell_junk_from_prose(spark, docs):
    rng = random.Random(2)
    good = [" ".join(rng.choices(WORDS, k=rng.randint(30, 200))) + "." for _ in range(150)]
    junk = [" ".join(w + "###" for w in rng.choices(WORDS, k=rng.randint(30, 200))) for _ in range(150)]
    table = spark.createDataFrame(list(enumerate(good + junk)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300)] + [(1, None), (None, 1)], "doc_id long, quality int")
    rows = classify(table, labels, "doc_id % 5 = 0").collect()
    assert np.mean([r.predicted == (r.doc_id < 150) for r in rows if r.held_out]) > 0.95
    assert {r.doc_id for r in keep_good(table, fit(document_stats(table), labels)).collect()} == {r.doc_id for r in rows if r.doc_id < 150}
    kept = {r.doc_id for r in apply_rules(table, labels).collect() if r.kept}
    assert len(kept) > 140 and max(kept) < 150
    assert {r.score for r in classify(docs, labels.limit(0)).collect()} == {0.5}
    assert apply_rules(docs, labels.limit(0)).count() == docs.count()


def test_trees_keep_their_direction():
    rng = np.random.default_rng(0)
    x = rng.random((2000, 3))
    y = (rng.random(2000) < 0.5 + 0.4 * np.sin(9 * x[:, 0]) * x[:, 1]).astype(float)
    trees = grow(x, y, monotone={0: -1})
    line = np.column_stack([np.linspace(0, 1, 50), np.full(50, 0.7), np.full(50, 0.2)])
    assert (np.diff(trees.margin(line)) <= 1e-12).all() and np.ptp(trees.margin(line)) > 0


def test_language_model(docs):
    model = LM.train(docs.where("doc_id % 7 != 2"))
    rows = LM.score(docs, model).collect()
    counts, texts = Counter(), {}
    for r in docs.collect():
        texts.setdefault(r.doc_id, []).append((r.text or "").encode().lower().split() + [None])
        if r.doc_id is not None and r.doc_id % 7 != 2:
            counts.update(texts[r.doc_id][-1])
    total, kinds = sum(counts.values()), len(counts)
    assert len(rows) == docs.count()
    for r in rows:
        options = [(len(t), sum(counts[w] > 0 for w in t), round(sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in t), 6)) for t in texts[r.doc_id]]
        assert (r.n_tokens, r.n_known, round(r.base_score, 6)) in options and r.train_tokens == total
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)
    # All words and the unseen one share a probability of one in every context, seen or not.
    seats = [LM._seats(r.asDict(), model.totals).run().average(model.samples) for r in model.counts.collect()]
    for context in (0, int(np.argmax(model.totals.customers)), 5):
        whole = sum(s.probability(np.arange(len(s.words)), np.ones(len(s.words), bool), np.full(len(s.words), context)).sum() for s in seats)
        unseen = seats[0].probability(np.zeros(1, np.int64), np.zeros(1, bool), np.array([context]))[0]
        assert whole + unseen == pytest.approx(1, abs=0.01)
    assert LM.score(docs.limit(0), LM.train(docs.limit(0))).count() == 0


def test_columns_of_documents_may_have_any_name(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    names = ["_hash", "starts", "ends", "text_hash", "n_bytes", "document", "_leaked", "item_id", "score", "quality", "component_id", "fingerprint"]
    values = range(len(names))
    table = spark.createDataFrame([(i, f"t{i} {passage}", *values) for i in range(3)] + [(3, None, *values)], "doc_id long, text string, " + ", ".join(f"{n} int" for n in names))
    left = remove_repeats(table, 51, words=True)
    assert left.columns == table.columns
    assert sorted(tuple(r) for r in left.collect()) == [(i, f"t{i} " if i < 3 else None, *values) for i in range(4)]
    benchmark = spark.createDataFrame([(1, "t1 w0 w1 w2 w3 w4 w5 w6 w7 w8 w9")], "item_id long, text string")
    for kept, ids in (
        (drop_leaks(table, benchmark), {3}),
        (keep_one_of_each_group(table.where("doc_id = 3")), {3}),
        (keep_good(table, fit(document_stats(table), spark.createDataFrame([], "doc_id long, quality int"))), {0, 1, 2, 3}),
    ):
        assert kept.columns == table.columns and {r.doc_id for r in kept.collect()} == ids


def test_form_counts_match_brute_force(spark):
    rng = random.Random(11)
    lines = ["a b c d e f g h i", "one $5 & two", " ", "", "#", "ü|é", "a b", "x\x0by\x0cz"]
    texts = [rng.choice(["\n", "\n", " "]).join(rng.choices(lines, k=rng.choice([0, 1, 4, 30]))) for _ in range(60)] + [None, " \n ", "w " * 2_500_000]
    want = []
    for k, text in enumerate(texts):
        data = (text or "").encode()
        words, seen, again = data.split(), set(), 0
        for line in data.split(b"\n"):
            again += bool(line.split()) and line in seen
            seen.add(line)
        windows = [b" ".join(words[i : i + 8]) for i in range(len(words) - 7)]
        found, repeated = Counter(windows), np.zeros(len(words), bool)
        for i in (i for i, w in enumerate(windows) if found[w] > 1):
            repeated[i : i + 8] = True
        n = int(repeated.sum())
        failed = len(words) < 20 or 100 * n > 30 * len(words)
        want.append((k, len(words), sum(len(w.decode()) for w in words), sum(map((text or "").count, "#*$%&|<>")), again, n, failed))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = apply_rules(table, spark.createDataFrame([], "doc_id long, quality int"))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert sorted(tuple(r) for r in rows.select(*columns).collect()) == want


def test_word_for_word_leaks_match_brute_force(spark):
    rng = random.Random(13)
    vocabulary = "lot bid sale price house river stone glass".split()
    items = [rng.choices(vocabulary, k=k) for k in (1, 4, 5, 7, 10, 11, 25, 25)]
    texts = []
    for _ in range(80):
        item, words = rng.choice(items), rng.choices(vocabulary, k=rng.choice([0, 6, 40]))
        begin = rng.randrange(max(1, len(item) - 9))
        texts.append(words[:5] + item[begin : begin + rng.choice([5, 9, 10, 25])] + words[5:])
    texts.append(rng.choices(["far", "away"], k=1_000_000) + items[-1][3:13])

    def windows(words, length):
        return {tuple(words[i : i + length]) for i in range(len(words) - length + 1)}

    want = {(d, i) for i, item in enumerate(items) if len(item) >= 5 for d, text in enumerate(texts)
            if windows(text, min(10, len(item))) & windows(item, min(10, len(item)))}
    table, benchmark = (spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(x)], f"{n} long, text string") for x, n in ((texts, "doc_id"), (items, "item_id")))
    assert {(r.doc_id, r.item_id) for r in find_leaks(table, benchmark).collect()} == want and len(want) > 20


def test_texts_longer_than_a_chunk(spark):
    rng = random.Random(17)
    long = " ".join(f"w{rng.randrange(10**6)}" for _ in range(700_000))
    table = spark.createDataFrame([(1, long), (2, long), (3, long[:-9] + " otherwise"), (4, "short text"), (5, None)], "doc_id long, text string")
    groups = {r.doc_id: r.component_id for r in group_near_copies(table).collect()}
    assert groups == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5}
    removed = {r.doc_id: r.n_bytes - r.n_removed for r in removal_report(table).collect()}
    assert removed == {1: 0, 2: 0, 3: len(" otherwise"), 4: 10, 5: 0}
    sizes = {r.doc_id: (r.size, r.text_crc32) for r in assign_shards(table).collect()}
    assert sizes == {r.doc_id: (len(r.text or "") + 1, zlib.crc32((r.text or "").encode())) for r in table.collect()}
    tokens = {r.doc_id: r.n_tokens for r in LM.score(table, LM.train(table)).collect()}
    assert tokens == {1: 700_001, 2: 700_001, 3: len((long[:-9] + " otherwise").split()) + 1, 4: 3, 5: 1}


def test_near_copies_are_joined_without_tables_held_by_the_driver(docs, capsys):
    group_near_copies(docs).explain()
    keep_one_of_each_group(docs).explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans
