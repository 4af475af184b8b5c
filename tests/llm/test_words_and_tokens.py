"""Token ids, packing, token files and edit counts against whole-text encodings.  All texts are made up."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from bidlens.llm.edit_counts import apply_edits, count_after_edits, count_leaves
from bidlens.llm.packing import _best_step, best_fit, local_search, pack
from bidlens.llm.rans_files import DamagedBlock, FrequencyTable, decode_block, encode_block, read_ids, write_ids
from bidlens.llm.token_ids import TextEncoder

ODD = ["IT'S <|ENDOFTEXT|> a", "<|endoftext|>x y", "ΑΣ ΣΑΣ. Σ", "İ Á á", " a b\x1cc\x85d", "don't 12km3 ...a'll!! x", "ﬁ Ⅷ K",
       "a\x00b \x00", "日本語 テキスト 。", "--- a-b_c", "😀😀 a😀", "", "   \n", "Straße GARÇON ñandú!", "the " * 3000, "x" * 5000]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    words = ["the", "Auction", "bids,", "naïve", "42", "über", "lot.", "qzxv"]
    rows = [(i, t) for i, t in enumerate(ODD)] + [(100 + i, " ".join(rng.choices(words, k=rng.choice([1, 30, 900])))) for i in range(60)]
    rows += [(200, None), (100, rows[-1][1]), (None, "no id")]
    return spark.createDataFrame([(a, b, "s") for a, b in rows], "doc_id long, text string, sequence_id string")


@pytest.fixture(scope="module")
def whole(docs, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return sorted(((r.doc_id, tokenizer.encode(r.text or "", add_special_tokens=False).ids) for r in docs.collect()), key=lambda x: (x[0] is not None, x))


def _crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_words_give_the_ids_of_whole_texts(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    ids, sizes = TextEncoder(path).encode([t.encode() for t in ODD])
    tokenizer, at = Tokenizer.from_file(path), 0
    for text, size in zip(ODD, sizes):
        assert ids[at : at + size].tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        at += size


def test_packing_places_every_piece_once(docs, whole, vocabulary):
    rows = pack(docs, vocabulary, size=256).collect()
    cut = sorted((d is not None, d or 0, k, s, _crc((ids + [0])[s : s + 256])) for d, ids in whole for k, s in enumerate(range(0, len(ids) + 1, 256)))
    assert sorted((r.doc_id is not None, r.doc_id or 0, r.piece, r.start, r.ids_crc32) for r in rows) == cut
    places = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == places.get(r.sequence_id, 0)
        places[r.sequence_id] = r.offset + r.length
    assert max(places.values()) <= 256 and len(places) <= -(-sum(places.values()) // 256) + 2


def test_local_search_empties_what_a_poor_start_leaves():
    lengths = np.random.default_rng(1).integers(20, 700, 600)
    start = [list(range(i, min(i + 2, 600))) for i in range(0, 600, 2)]
    start = [b for b in start if lengths[b].sum() <= 1024] + [[i] for b in start if lengths[b].sum() > 1024 for i in b]
    better = local_search(lengths, start, 1024, patience=1000)
    assert sorted(i for b in better for i in b) == list(range(600)) and max(lengths[b].sum() for b in better) <= 1024
    assert len(better) <= 1.03 * len(best_fit(lengths, 1024))


def test_local_search_exchanges_two_for_one_among_many():
    # The second sequence has room for one token more; only documents of 3 and 4 tokens for that of 6 use it.
    lengths, bins = np.array([3] * 30 + [4] * 30 + [6, 993]), [list(range(60)), [60, 61]]
    gone, target, back = _best_step(lengths, bins, np.array([210, 999]), np.repeat([0, 1], [60, 2]), np.arange(62), 0, 1000)
    assert (lengths[list(gone)].sum(), target, back) == (7, 1, 60)


def test_token_files_give_back_all_ids(spark, docs, whole, vocabulary, scratch_dir):
    write_ids(docs, vocabulary, scratch_dir + "/ids")
    rows = read_ids(spark.newSession(), scratch_dir + "/ids").orderBy("start").collect()
    assert [r.start for r in rows] == np.append(0, np.cumsum([r.n_tokens for r in rows])[:-1]).tolist()
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in rows), key=lambda d: (d is not None, d))
    assert sorted(r.ids_crc32 for r in rows) == sorted(_crc(ids + [2]) for _, ids in whole)


def test_coded_blocks_round_trip_and_notice_damage():
    for ids in (np.random.default_rng(3).zipf(1.3, 300_000) % 50_000, np.full(5000, 7), np.array([3])):
        table = FrequencyTable.of(np.bincount(ids))
        payload, places, sums = encode_block(ids.astype(np.uint32), table)
        assert (decode_block(payload, places, sums, len(ids), table) == ids).all()
    with pytest.raises(DamagedBlock):
        decode_block(payload, places, [sums[0] ^ 1], len(ids), table)


def test_counts_follow_edits(spark, docs, vocabulary):
    rng = random.Random(9)
    texts = {r.doc_id: r.text or "" for r in docs.collect() if r.doc_id not in (None, 100)}
    edits = [(d, k, rng.randint(0, 4000), rng.choice([None, 0, 1, 9, 700]), rng.choice(["", None, "new", " a b ", "x.\n"])) for d in texts for k in range(6)]
    made = spark.createDataFrame(edits + [(999, 1, 0, 1, "x")], "doc_id long, edit int, start int, length int, new_text string")
    got = {r.doc_id: r for r in count_after_edits(docs.where("doc_id != 100"), made, vocabulary).collect()}
    for d, _, start, length, new in edits:
        text = texts[d]
        start = min(start, len(text))
        texts[d] = text[:start] + (new or "") + text[start + (length or 0) :]
    tokenizer = Tokenizer.from_file(vocabulary)
    assert {d: r.tokens_after for d, r in got.items()} == {d: len(tokenizer.encode(t, add_special_tokens=False).ids) for d, t in texts.items()}


def test_later_edits_use_the_stored_leaves(spark, vocabulary, scratch_dir):
    rng = random.Random(12)
    texts = {d: " ".join(rng.choices(["the", "Auction", "bids,", "naïve", "42", "lot.\n"], k=n)) for d, n in enumerate((0, 1, 400, 5000, 900_000))}
    tokenizer, encoded = Tokenizer.from_file(vocabulary), 0
    counted = count_leaves(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), vocabulary)
    for turn in range(3):
        path = f"{scratch_dir}/leaves-{turn}"
        counted.write.parquet(path)
        edits = [(d, k, rng.randint(0, len(t)), rng.choice([0, 5, 300]), rng.choice(["", "new", " a b ", "long text " * 200])) for d, t in texts.items() for k in range(3)]
        for d, _, start, length, new in edits:
            start = min(start, len(texts[d]))
            texts[d] = texts[d][:start] + new + texts[d][start + length :]
        made = spark.createDataFrame(edits, "doc_id long, edit int, start int, length int, new_text string")
        counted = apply_edits(spark.read.parquet(path), made, vocabulary)
        rows = {r.doc_id: r for r in counted.collect()}
        assert {d: r.text for d, r in rows.items()} == texts
        assert {d: r.tokens_after for d, r in rows.items()} == {d: len(tokenizer.encode(t, add_special_tokens=False).ids) for d, t in texts.items()}
        assert all(sum(r.leaf_tokens) == r.tokens_after and max(r.leaf_characters) < 600 for r in rows.values())
        encoded += sum(r.encoded_characters for r in rows.values())
    assert encoded < 3 * 15 * 4000 < len(texts[4])


def test_empty_tables(spark, docs, vocabulary, scratch_dir):
    none = docs.limit(0)
    assert pack(none, vocabulary).count() == 0
    assert count_after_edits(none, spark.createDataFrame([], "doc_id long, edit int, start int, length int, new_text string"), vocabulary).count() == 0
    write_ids(none, vocabulary, scratch_dir + "/none")
    assert read_ids(spark, scratch_dir + "/none").count() == 0
