"""Benchmark decontamination by template canonicalisation.

Numbers, units and names in benchmark items and documents are replaced by typed
placeholders, so a question with new numbers or names keeps its template.
Windows of template words are joined by hash.  Where windows line up, the
replaced values must correspond one to one, value by value, over the whole
aligned passage; a text that merely has the same shape as an item fails this.
A capital at the start of a sentence may begin a name or any other word, so there
are two templates: one takes such words literally, the other takes them for names.
Word-for-word windows (letter case and outer punctuation aside) are joined too
and need no such check.

An item shorter than a window is looked for as a whole, unless it has fewer than
``shortest`` words: "yes" or "in 1912" in a document is no evidence of anything.  With
``shortest`` 1 every item is looked for.  Template windows that hold
fewer literal words than placeholders are no evidence and are not used.  Null and
empty texts or items match nothing.  Repeated rows give repeated findings.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.llm.words import WordTable, mix, segment_ids, text_chunks, window_names

WINDOW = 10
SHORTEST = 5
# Words for units of measure and money, treated as placeholders of one kind.
UNITS = frozenset(
    "km m cm mm mile miles foot feet inch inches yard yards kg g mg lb lbs pound pounds ounce ounces ton tons "
    "l ml liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks "
    "month months year years dollar dollars cent cents euro euros percent % degrees meter meters metre metres".split()
)
NUMBER, UNIT, NAME = 1, 2, 3
# How windows are read: word for word, with placeholders, and with placeholders for capitalised first words too.
LITERAL, TEMPLATE, FIRST_NAMES = FORMS = 0, 1, 2
_OUTER = bytes(c for c in range(33, 127) if not chr(c).isalnum() and c != 37)
# Bits of the fixed-size filter that spares the join documents' windows no item has.
FILTER_SLOTS = 1 << 22
FOUND = "row_id long, text_hash long, key long, form int, length int, at int, slots array<string>"
FOUND_COLUMNS = ["row_id", "text_hash", "key", "form", "length", "at", "slots"]


def _describe(words: list[bytes]) -> tuple[np.ndarray, ...]:
    """Per word: its name, its kind of placeholder, whether a capital begins it, and whether a sentence ends after it."""
    cores = [w.strip(_OUTER).decode("utf-8", "replace") for w in words]
    low = [c.lower() for c in cores]
    names = np.array([xxhash.xxh64_intdigest(c) if c else 0 for c in low], np.uint64)
    kinds = np.array([UNIT if c in UNITS else NUMBER if any("0" <= b <= "9" for b in c) else 0 for c in low], np.uint8)
    capital = np.array([c[:1].isupper() and (len(c) == 1 or not c.isupper()) for c in cores], bool)
    ends = np.array([w[-1:] in (b".", b"!", b"?", b":") for w in words], bool)
    return names, kinds, capital, ends


class _Words:
    """The words of a chunk of texts that are more than punctuation, with their names and placeholders in each form."""

    def __init__(self, texts: list[bytes], table: WordTable):
        self.documents = [t.split() for t in texts]
        codes, (names, kinds, capital, ends) = table.look_up(self.documents)
        text = segment_ids(np.fromiter(map(len, self.documents), np.int64, len(texts)))
        begins = np.ones(len(codes), bool)  # first words of sentences, whose capital says nothing
        begins[1:] = ends[codes[:-1]] | (text[1:] != text[:-1])
        real = np.flatnonzero(names[codes])
        self.text, literal, kind = text[real], names[codes[real]], kinds[codes[real]]
        named = (kind == 0) & capital[codes[real]]
        self.kinds = np.zeros_like(kind), np.where(named & ~begins[real], NAME, kind), np.where(named, NAME, kind)
        self.names = [np.where(k > 0, k, literal).astype(np.uint64) for k in self.kinds]
        self.place = np.arange(len(real)) - np.searchsorted(self.text, self.text)
        self.word = real - np.searchsorted(text, self.text)
        self.sizes = np.bincount(self.text, minlength=len(texts))

    def windows(self, length: int, form: int) -> tuple[np.ndarray, np.ndarray]:
        """Where windows of ``length`` words begin that stay inside one text, and their keys."""
        if len(self.text) < length:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        keys = window_names(self.names[form], length)
        starts = np.flatnonzero(self.text[: len(keys)] == self.text[length - 1 :])
        return starts, mix(keys[starts], np.full(len(starts), len(FORMS) * length + form, np.uint64))

    def slots(self, start: int, length: int, form: int) -> list[str]:
        """The values that placeholders stand for in a window."""
        words = self.documents[self.text[start]]
        at = np.flatnonzero(self.kinds[form][start : start + length]) + start
        return [words[w].strip(_OUTER).decode("utf-8", "replace").lower() for w in self.word[at]]


def _find(choose, lengths: list[int]):
    """A task that emits the windows for which ``choose(words, starts, keys, length, form)`` holds."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(_describe)
        for part, texts in text_chunks(batches):
            ids, words, rows = part.column(0).to_pylist(), _Words(texts, table), []
            for length in lengths:
                for form in FORMS:
                    starts, keys = words.windows(length, form)
                    chosen = choose(words, starts, keys, length, form)
                    for start, key in zip(starts[chosen].tolist(), keys[chosen].view(np.int64).tolist()):
                        text = int(words.text[start])
                        text_hash = int(np.uint64(xxhash.xxh64_intdigest(texts[text], 42)).astype(np.int64))
                        slots = words.slots(start, length, form)
                        rows.append((ids[text], text_hash, key, form, length, int(words.place[start]), slots))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.list_(pa.string())]
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=FOUND_COLUMNS)

    return run


def _evidence(words: _Words, starts: np.ndarray, keys: np.ndarray, length: int, form: int) -> np.ndarray:
    """Windows of items: of the item's own size if that is less than WINDOW, and templates of mostly literal words."""
    literal = np.concatenate([[0], np.cumsum(words.kinds[form] == 0)])
    mostly = 2 * (literal[starts + length] - literal[starts]) >= length  # always so word for word
    return mostly & (np.minimum(words.sizes[words.text[starts]], WINDOW) == length)


def find_leaks(docs: DataFrame, benchmark: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """(doc_id, item_id, text_hash, n_windows, reworded): documents that hold a passage of a benchmark item.

    n_windows counts the matching windows; reworded is true where none of them is word for word.
    """
    items = (
        benchmark.selectExpr("cast(item_id as long) row_id", "text")
        .mapInArrow(_find(_evidence, list(range(shortest, WINDOW + 1))), FOUND)
        .selectExpr("row_id item_id", "key", "length", "at item_at", "slots item_slots")
        .checkpoint()
    )
    lengths = [r["length"] for r in items.select("length").distinct().collect()]
    # At most FILTER_SLOTS small numbers, however many items there are.
    slots = items.select(F.expr(f"key & {FILTER_SLOTS - 1}").alias("slot")).distinct().toPandas()["slot"]
    wanted = np.zeros(FILTER_SLOTS, bool)
    wanted[slots.to_numpy(np.int64)] = True

    def passes(words: _Words, starts: np.ndarray, keys: np.ndarray, length: int, form: int) -> np.ndarray:
        return wanted[(keys & np.uint64(FILTER_SLOTS - 1)).astype(np.int64)]

    found = docs.selectExpr("cast(doc_id as long) row_id", "text").mapInArrow(_find(passes, lengths), FOUND)
    aligned = found.drop("length").join(items.drop("length"), "key").selectExpr(
        "row_id doc_id", "text_hash", "item_id", "at", "at - item_at shift", f"greatest(form, {TEMPLATE}) template",
        "size(slots) = 0 literal", "arrays_zip(item_slots, slots) pairs",
    )
    passages = aligned.groupBy("doc_id", "text_hash", "item_id", "shift", "template").agg(
        F.collect_set("at").alias("places"), F.max("literal").alias("literal"),
        F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs"),
    )
    one_to_one = "size(pairs) = size(array_distinct(pairs.item_slots)) and size(pairs) = size(array_distinct(pairs.slots))"
    return (
        passages.where(f"literal or {one_to_one}")
        .groupBy("doc_id", "item_id", "text_hash")
        .agg(F.size(F.array_distinct(F.flatten(F.collect_set("places")))).cast("long").alias("n_windows"), (~F.max("literal")).alias("reworded"))
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """The rows of ``docs``, all columns, whose text holds no passage of a benchmark item."""
    leaked = find_leaks(docs, benchmark, shortest).select("text_hash").distinct()
    # Columns are taken from their tables, so no name can clash with the documents' own.
    return docs.join(leaked, F.xxhash64(docs["text"]) == leaked["text_hash"], "left_anti")
