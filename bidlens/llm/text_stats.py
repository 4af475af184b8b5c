"""Counts that describe a document's form, taken over whole texts, and features made of them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bidlens.llm.words import WordCodes, mix, segment_ids, text_chunks, window_names

REPEAT_WINDOW = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_distinct", "n_upper", "n_lower", "n_short", "n_digits", "n_marks"]
STATS_SCHEMA = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)


def _bytes_in(characters: bytes) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[list(characters)] = 1
    return table


_BREAK = _bytes_in(b" \t\n\x0b\x0c\r")
_SYMBOL = _bytes_in(b"#*$%&|<>")
_UPPER = _bytes_in(bytes(range(65, 91)))
_LOWER = _bytes_in(bytes(range(97, 123)))
_DIGIT = _bytes_in(b"0123456789")
_MARK = _bytes_in(b".,;:!?")
_POINT = 1 - _bytes_in(bytes(range(0x80, 0xC0)))  # bytes that begin a code point


def _repeated_lines(text: bytes) -> tuple[int, int]:
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return len(lines), len(lines) - len(set(lines))


def _repeated_words(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per document, the words inside word windows that occur more than once in it."""
    covered = np.zeros(len(codes) + 1, np.int32)
    documents = segment_ids(counts)
    names = window_names(codes, REPEAT_WINDOW)
    if len(names):
        last = documents[REPEAT_WINDOW - 1 :]
        inside = np.flatnonzero(documents[: len(names)] == last)
        names = mix(names[inside], last[inside].astype(np.uint64))
        order = np.argsort(names)
        ranked = names[order]
        same = ranked[1:] == ranked[:-1]
        twice = np.zeros(len(ranked), bool)
        twice[1:] |= same
        twice[:-1] |= same
        starts = inside[order[twice]]
        covered[starts] += 1
        covered[starts + REPEAT_WINDOW] -= 1
    return np.bincount(documents[np.cumsum(covered[:-1]) > 0], minlength=len(counts))


def chunk_counts(texts: list[bytes]) -> np.ndarray:
    """A row of COUNTS for each text."""
    out = np.zeros((len(texts), len(COUNTS)), np.int64)
    if not texts:
        return out
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    starts = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)

    def total(flags: np.ndarray) -> np.ndarray:
        return np.add.reduceat(flags, starts, dtype=np.int64)

    gap = _BREAK[data]
    ended = np.zeros(len(data), np.uint8)  # breaks after a word of four bytes or more
    ended[4:] = gap[4:] & (1 - (gap[3:-1] | gap[2:-2] | gap[1:-3] | gap[:-4]))
    documents = [t.split() for t in texts]
    counts = np.fromiter(map(len, documents), np.int64, len(texts))
    lines = np.array([_repeated_lines(t) for t in texts], np.int64)
    out[:, 0] = counts
    out[:, 1] = total(_POINT[data] & (1 - gap))
    out[:, 2] = total(_SYMBOL[data])
    out[:, 3] = lines[:, 1]
    out[:, 4] = _repeated_words(WordCodes().encode(documents), counts)
    out[:, 5] = lines[:, 0]
    out[:, 6] = [len(set(d)) for d in documents]
    out[:, 7] = total(_UPPER[data])
    out[:, 8] = total(_LOWER[data])
    out[:, 9] = counts - total(ended)
    out[:, 10] = total(_DIGIT[data])
    out[:, 11] = total(_MARK[data])
    return out


def document_stats(docs: DataFrame) -> DataFrame:
    """One row of counts per row of ``docs`` (doc_id, text); a null text counts as empty."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_chunks(batches):
            counts = chunk_counts(texts)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *(pa.array(counts[:, i]) for i in range(len(COUNTS)))], names=["doc_id", *COUNTS]
            )

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, STATS_SCHEMA)


FEATURES = ["log_words", "word_length", "symbols", "repeated_lines", "repeated_words",
            "distinct", "upper", "short_words", "digits", "marks", "line_words"]


# Ordinary prose, per word.  Shares are taken as if so many words of it followed the text, so
# that one capital or full stop does not decide about a text of a few words.
USUAL = {"word_chars": 5.0, "n_distinct": 0.75, "n_upper": 0.08, "n_lower": 4.7, "n_short": 0.3, "n_marks": 0.14, "n_lines": 0.025}
USUAL_WORDS = 8


def features(counts: np.ndarray) -> np.ndarray:
    """FEATURES of each row of COUNTS: sizes on a log scale, the others as shares of their whole."""
    c = dict(zip(COUNTS, counts.astype(np.float64).T))
    more = {k: c[k] + USUAL_WORDS * USUAL.get(k, 0) for k in COUNTS}
    words = c["n_words"] + USUAL_WORDS
    return np.column_stack([
        np.log1p(c["n_words"]),
        np.log(more["word_chars"] / words),
        np.log1p(c["n_symbols"] / words),
        c["n_dup_lines"] / np.maximum(c["n_lines"], 1),
        c["n_repeat_words"] / words,
        more["n_distinct"] / words,
        more["n_upper"] / (more["n_upper"] + more["n_lower"]),
        more["n_short"] / words,
        np.log1p(c["n_digits"] / words),
        np.log1p(more["n_marks"] / words),
        np.log(words / more["n_lines"]),
    ])
