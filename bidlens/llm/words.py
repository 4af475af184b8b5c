"""Whole texts inside Arrow tasks: bounded chunks, words, and small integers for words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text worked on at once in a task; a longer single document makes a chunk of its own.
CHUNK_BYTES = 4 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def text_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches with their texts as UTF-8 bytes; a null text counts as empty."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column)).cast(pa.binary())
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        block = np.cumsum(sizes) // limit
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(sizes)] if len(sizes) else [0]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start), [t or b"" for t in texts.slice(start, end - start).to_pylist()]


class WordCodes(dict):
    """Gives each new word the next integer; ``fresh`` lists words not yet taken by the caller."""

    def __init__(self):
        super().__init__()
        self.fresh: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        code = self[word] = len(self)
        self.fresh.append(word)
        return code

    def take_fresh(self) -> list[bytes]:
        fresh, self.fresh = self.fresh, []
        return fresh

    def encode(self, documents: list[list[bytes]]) -> np.ndarray:
        total = sum(map(len, documents))
        return np.fromiter(map(self.__getitem__, chain.from_iterable(documents)), np.int32, total)


def mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A 64-bit name for each pair of 64-bit names."""
    with np.errstate(over="ignore"):
        h = left * _ODD[0]
        h ^= h >> np.uint64(29)
        h += right
        h *= _ODD[1]
        h ^= h >> np.uint64(32)
    return h


def window_names(names: np.ndarray, length: int) -> np.ndarray:
    """A name for each run of ``length`` names, by joining runs of half the length.

    Entry i stands for names i to i + length - 1; the result is shorter by length - 1.
    """
    if length < 1 or len(names) < length:
        return np.zeros(0, np.uint64)
    size, run = 1, names.astype(np.uint64)
    while size < length:
        step = min(size, length - size)
        run = mix(run[: len(run) - step], run[step:])
        size += step
    return run


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(lengths), dtype=np.int64), lengths)


def gather_runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of runs put one after another: starts[0], starts[0] + 1, ..., starts[1], ..."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total, dtype=np.int64) + np.repeat(starts - (ends - lengths), lengths)


class WordTable:
    """Values computed once for each distinct word of a task and looked up for every occurrence.

    ``describe`` turns a list of words into arrays with one entry per word.  The table starts anew
    once it holds more than ``limit`` words, which bounds its memory.
    """

    def __init__(self, describe, limit: int = 300_000):
        self.describe, self.limit = describe, limit
        self.codes, self.columns = WordCodes(), None

    def look_up(self, documents: list[list[bytes]]) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        """A code for each word of all documents in order, and the arrays that the codes index."""
        if len(self.codes) > self.limit:
            self.codes, self.columns = WordCodes(), None
        codes = self.codes.encode(documents)
        fresh = self.codes.take_fresh()
        if fresh or self.columns is None:
            new = self.describe(fresh)
            self.columns = new if self.columns is None else tuple(map(np.concatenate, zip(self.columns, new)))
        return codes, self.columns
