"""Removal of long repeated byte strings by distributed prefix doubling.

Every byte covered by a string of ``length`` bytes that also starts elsewhere in
the corpus is removed.  Names stand for the ranks of a suffix array: equal names
mean equal strings, and the name of a longer string is made from the names of
shorter ones at growing offsets.  Spark sorts and counts the names and goes on
only with those that are not unique:

1. Short names (a third of ``length``).  Only one position in each stretch of
   text is compared, its anchor: the position with the smallest short name among
   those where a short string still fits into a whole one.  The anchor depends on
   the string alone, so equal strings have equal anchors in equal places.
2. Longer names.  All whole strings that share an anchor start next to each other.
   Where that entire stretch of starts occurs again, all of them repeat.  Where an
   anchor has differing stretches, one copy of each is cut into steps of a few
   starts, compared by the bytes that all strings of a step have in common.
3. Whole names.  Steps that differ in turn are compared start by start.

Equal texts share all results, which are kept per text, not per row.  Null and
empty texts have nothing to remove.  Positions are bytes of the UTF-8 text.

The same steps also compare words instead of bytes: ``length`` then counts words,
white space between them does not matter, and a removed run takes the white space
after it along.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.session import checkpointed, stored
from bidlens.llm.words import WordTable, gather_runs, mix, text_chunks, window_names

LENGTH = 400
SEED = 42  # of Spark's xxhash64
BLOCK_BYTES = 1 << 19
POSITION = np.uint64(0xFFFFFFFF)
# Identifies a text: its hash and its size.
TEXT = ["text_hash", "n_bytes"]
# Starts in a row: the name of what their strings share, the name of all they cover, where they are, and how far
# behind the first the anchor is.
STARTS = "core long, hull long, text_hash long, n_bytes long, first int, width int, lead int"
START_NAMES = ["core", "hull", *TEXT, "first", "width", "lead"]


def _units(words: bool):
    """A function that gives the names of all bytes or words of some texts in order, and their number in each text."""
    table = WordTable(lambda fresh: (np.array([xxhash.xxh64_intdigest(w) for w in fresh], np.uint64),))

    def split(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if not words:
            return np.frombuffer(b"".join(texts), np.uint8), np.fromiter(map(len, texts), np.int64, len(texts))
        documents = [t.split() for t in texts]
        codes, (names,) = table.look_up(documents)
        return names[codes], np.fromiter(map(len, documents), np.int64, len(texts))

    return split


def _word_begins(text: bytes) -> np.ndarray:
    """Where each word begins, the first together with the white space before it, and the end of the text."""
    data = np.frombuffer(text, np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    begins = np.flatnonzero(~space & np.append(True, space[:-1]))
    return np.concatenate([[0], begins[1:], [len(text)]])


def _short(length: int) -> int:
    return -(-length // 3)


def _long_names(short: np.ndarray, at: np.ndarray, size: int, length: int) -> np.ndarray:
    """Names of the strings of ``size`` bytes that start at ``at``, each from three short names that cover it."""
    rest = size - _short(length)
    return mix(mix(short[at], short[at + rest // 2]), short[at + rest])


def _hulls(short: np.ndarray, first: np.ndarray, width: np.ndarray, length: int) -> np.ndarray:
    ends = mix(_long_names(short, first, length, length), _long_names(short, first + width - 1, length, length))
    return mix(ends, width.astype(np.uint64))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size < width:
        step = min(size, width - size)
        values = np.minimum(values[:-step], values[step:])
        size += step
    return values


def text_anchors(names: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(text number, core, hull, first, width, lead) of each anchor's starts, first to first + width - 1.

    ``names`` are those of all texts one after another, ``sizes`` their number in each text.
    """
    counts = np.maximum(sizes - length + 1, 0)
    if not counts.sum():
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    begins = np.cumsum(sizes) - sizes
    starts = gather_runs(begins, counts)
    short = window_names(names, _short(length))
    ranked = (short & ~POSITION) | np.arange(len(short), dtype=np.uint64)
    anchor = (_sliding_min(ranked, length - _short(length) + 1)[starts] & POSITION).astype(np.int64)
    run = np.concatenate([[0], np.flatnonzero(anchor[1:] != anchor[:-1]) + 1])
    width = np.diff(np.append(run, len(anchor)))
    first = starts[run]
    text = np.searchsorted(begins + sizes, first, side="right")
    return text, short[anchor[run]], _hulls(short, first, width, length), first - begins[text], width, anchor[run] - first


def _rows(core, hull, text_hash, n_bytes, first, width, lead) -> list[pa.Array]:
    kinds = [np.int64] * 4 + [np.int32] * 3
    return [pa.array(x.view(k) if x.dtype == np.uint64 else x.astype(k)) for x, k in zip((core, hull, text_hash, n_bytes, first, width, lead), kinds)]


def _anchors(docs: DataFrame, length: int, words: bool) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = _units(words)
        for part, texts in text_chunks(batches, limit=BLOCK_BYTES):
            texts = [t for t in texts if len(t) >= length]
            text, core, hull, first, width, lead = text_anchors(*units(texts), length)
            hashes = np.array([xxhash.xxh64_intdigest(t, SEED) for t in texts], np.uint64)
            sizes = np.fromiter(map(len, texts), np.int64, len(texts))
            yield pa.RecordBatch.from_arrays(_rows(core, hull, hashes[text], sizes[text], first, width, lead), names=START_NAMES)

    return docs.select("text").mapInArrow(run, STARTS)


def _cut(samples: DataFrame, step: int, length: int, words: bool) -> DataFrame:
    """The starts of ``samples`` (text_hash, n_bytes, text, starts) in steps of at most ``step``, with what they are cut from."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = _units(words)
        for part, texts in text_chunks(batches, column="text", limit=BLOCK_BYTES):
            starts = part.column(3)
            core, hull, first, width, lead = (f.to_numpy() for f in starts.flatten().flatten())
            text = np.repeat(np.arange(len(texts)), np.diff(starts.offsets.to_numpy()))
            names, sizes = units(texts)
            short = window_names(names, _short(length))
            # Steps are counted from the anchor, so equal strings fall into equal steps.
            lowest = (lead - width + 1) // step
            count = lead // step - lowest + 1
            of, number = np.repeat(np.arange(len(core)), count), gather_runs(lowest, count)
            begin = np.maximum(0, lead[of] - number * step - step + 1)
            own = np.minimum(width[of] - 1, lead[of] - number * step) - begin + 1
            place = (np.cumsum(sizes) - sizes)[text[of]] + first[of]
            shared = mix(_long_names(short, place + lead[of] - number * step, length - step + 1, length), number.astype(np.uint64))
            keys = [part.column(k).to_numpy()[text[of]] for k in (0, 1)]
            rows = _rows(shared, _hulls(short, place + begin, own, length), *keys, first[of] + begin, own, lead[of] - begin)
            yield pa.RecordBatch.from_arrays([*rows, pa.array(core[of]), pa.array(hull[of]), pa.array(begin.astype(np.int32))],
                                             names=[*START_NAMES, "from_core", "from_hull", "begin"])

    return samples.select(*TEXT, "text", "starts").mapInArrow(run, STARTS + ", from_core long, from_hull long, begin int")


def _repeated_starts(rows: DataFrame, texts: DataFrame, steps: list[int], length: int, words: bool) -> DataFrame:
    """(core, hull, runs): which starts of each distinct hull in ``rows`` have a string that is elsewhere too, as (at, n)."""
    hulls = rows.groupBy("core", "hull", "width", "lead").agg(F.count("*").alias("copies"), F.min(F.struct(*TEXT, "first")).alias("sample"))
    if steps:
        hulls = checkpointed(hulls)
    again = hulls.where("copies > 1").select("core", "hull", F.expr("array(struct(0 as at, width as n))").alias("runs"))
    if not steps:
        return again
    differing = hulls.groupBy("core").count().where("count > 1").select("core")
    samples = (
        hulls.join(differing, "core", "left_semi")
        .groupBy("sample.text_hash", "sample.n_bytes")
        .agg(F.collect_list(F.struct("core", "hull", "sample.first", "width", "lead")).alias("starts"))
    )
    finer = stored(_cut(samples.join(texts, TEXT), steps[0], length, words), "starts")
    shared = _not_unique(finer)
    found = _repeated_starts(shared, texts, steps[1:], length, words)
    single = (
        shared.join(found, ["core", "hull"]).groupBy("from_core", "from_hull")
        .agg(F.flatten(F.collect_list(F.expr("transform(runs, x -> struct(x.at + begin as at, x.n as n))"))).alias("runs"))
        .selectExpr("from_core core", "from_hull hull", "runs")
    )
    return again.union(single.join(hulls.where("copies = 1").select("core", "hull"), ["core", "hull"], "left_semi"))


def _not_unique(rows: DataFrame) -> DataFrame:
    return rows.join(rows.groupBy("core").count().where("count > 1").select("core"), "core", "left_semi")


def repeated_runs(docs: DataFrame, length: int = LENGTH, words: bool = False) -> DataFrame:
    """One row per distinct text of ``docs`` that loses bytes.

    text_hash and n_bytes identify the text (Spark's xxhash64 and octet_length); starts and ends are
    the removed runs, n_removed their bytes, and kept_sha256 the digest of what stays.
    """
    anchors = stored(_not_unique(stored(_anchors(docs, length, words), "anchors")), "repeated-anchors")
    texts = (
        docs.select(F.expr("xxhash64(text)").alias("text_hash"), F.expr("cast(octet_length(text) as long)").alias("n_bytes"), "text")
        .where(F.col("n_bytes") >= length)
        .dropDuplicates(TEXT)
        .join(anchors.select(*TEXT).distinct(), TEXT, "left_semi")
    )
    texts = stored(texts, "texts")
    found = _repeated_starts(anchors, texts, [max(1, length // 12), 1], length, words)
    covered = (
        anchors.select("core", "hull", *TEXT, "first").distinct().join(found, ["core", "hull"])
        .groupBy(*TEXT).agg(F.flatten(F.collect_list(F.expr("transform(runs, x -> struct(x.at + first as at, x.n as n))"))).alias("covered"))
    )
    return texts.join(covered, TEXT).select(*TEXT, "text", "covered").mapInArrow(
        _runs(length, words), "text_hash long, n_bytes long, starts array<long>, ends array<long>, n_removed long, kept_sha256 string"
    )


def _runs(length: int, words: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_chunks(batches):
            rows = []
            for text, hit in zip(texts, part.column(3)):
                first, count = (f.to_numpy() for f in hit.values.flatten())
                order = np.argsort(first)
                first, end = first[order], np.maximum.accumulate((first + count - 1 + length)[order])
                gap = np.flatnonzero(first[1:] > end[:-1])
                starts, ends = first[np.append(0, gap + 1)], end[np.append(gap, len(end) - 1)]
                if words:
                    begins = _word_begins(text)
                    starts, ends = begins[starts], begins[ends]
                starts, ends = starts.tolist(), ends.tolist()
                kept = keep(text, starts, ends)
                rows.append((starts, ends, len(text) - len(kept), hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*rows)) if rows else [[]] * 4
            kinds = [pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=[*TEXT, "starts", "ends", "n_removed", "kept_sha256"],
            )

    return run


def keep(text: bytes, starts: Iterable[int], ends: Iterable[int]) -> bytes:
    """What is left of ``text`` without the runs."""
    return b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))


def removal_report(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) for every row of ``docs`` (doc_id, text)."""
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "coalesce(text, '') text")
    facts = docs.selectExpr("doc_id", "xxhash64(text) text_hash", "cast(octet_length(text) as long) n_bytes", "sha2(text, 256) whole")
    return facts.join(repeated_runs(docs, length), TEXT, "left").selectExpr(
        "doc_id", "n_bytes", "coalesce(n_removed, 0L) n_removed", "coalesce(size(starts), 0L) n_spans",
        "coalesce(kept_sha256, whole) kept_sha256",
    )


def remove_repeats(docs: DataFrame, length: int = LENGTH, words: bool = False) -> DataFrame:
    """``docs``, all columns, with every repeated run of ``length`` bytes, or words, and more cut out of the text.

    A character cut in two is dropped, n_chars (where there is such a column) follows the text, and a
    document of which nothing is left goes.
    """
    # Columns go by position here, so no name can clash with the documents' own.
    runs = repeated_runs(docs.select("text"), length, words)
    whole = docs.select(F.struct("*").alias("document"), F.xxhash64("text").alias("text_hash"), F.octet_length("text").cast("long").alias("n_bytes"))
    names, at = docs.columns, docs.columns.index("text")
    joined = whole.join(runs, TEXT, "left").select("document.*", "starts", "ends").toDF(*map(str, range(len(names) + 2)))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_chunks(batches, column=str(at)):
            old, starts, ends = part.column(at), part.column(len(names)), part.column(len(names) + 1)
            new = [
                t.as_py() if not a.is_valid else keep(b, a.as_py(), e.as_py()).decode("utf-8", "ignore")
                for t, b, a, e in zip(old, texts, starts, ends)
            ]
            columns = [part.column(i) for i in range(len(names))]
            columns[at] = pa.array(new, old.type)
            out = pa.RecordBatch.from_arrays(columns, names=names)
            yield out.filter(pa.array([not (a.is_valid and not n) for n, a in zip(new, starts)], pa.bool_()))

    cut = joined.mapInArrow(run, docs.schema)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut
