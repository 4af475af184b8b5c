"""Stretches of text that repeat with a period, and texts without the repetition.

A run is a maximal stretch of consecutive words in which words one period apart are equal.  Every run contains its
Lyndon root: the longest Lyndon word at that place, under the order of the words or under the reversed order.  So
the method finds, for every place, the longest Lyndon word that starts there under both orders, takes those that
come twice in a row as roots, and extends them as far as the period lasts.

The Lyndon words come from the grouping phase of Baier's suffix sorter.  Places are grouped by their first word;
the highest group is final, and the nearest lower place before each of its members takes that member's word into
its own, which puts it in a new group just above its old one.  No suffix array is built.

A run of at least ``shortest`` words and ``repeats`` periods shows the same window of words twice, so only
stretches covered by windows that recur in the text are grouped; runs cannot reach beyond them.  Windows are
compared by 64-bit names, which may keep a stretch for nothing but never drop one.

A null or empty text has no words and no runs.  Repeated rows are treated alike.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bidlens.llm.words import WordCodes, mix, segment_ids, text_chunks, window_names

SHORTEST = 24
REPEATS = 3


def lyndon_lengths(codes: np.ndarray) -> np.ndarray:
    """For each place the length of the longest Lyndon word that starts there, under the order of ``codes``."""
    n = len(codes)
    _, first = np.unique(codes, return_inverse=True)
    group, out = first.tolist(), [0] * n
    by_code = np.argsort(first, kind="stable").tolist()
    ends = np.cumsum(np.bincount(first)).tolist() if n else []
    members = [by_code[a:b] for a, b in zip([0, *ends], ends)]
    size = [1] * len(members)
    above, below = [*range(1, len(members)), -1], list(range(-1, len(members) - 1))
    # Places that are not final yet, as a linked list; entry n stands for both ends.
    left, right = [n, *range(n)], [*range(1, n + 1), 0]
    current = len(members) - 1
    while current >= 0:
        length, taken = size[current], {}
        for place in members[current]:
            if group[place] != current:
                continue  # moved to a higher group
            out[place] = length
            before, after = left[place], right[place]
            right[before], left[after] = after, before
            if before != n:
                taken[before] = taken.get(before, 0) + 1
        members[current] = ()
        new: dict[tuple[int, int], int] = {}
        for place, count in taken.items():
            old = group[place]
            if (old, count) not in new:
                new[old, count] = len(members)
                members.append([])
                size.append(size[old] + count * length)
                above.append(-1)
                below.append(-1)
            group[place] = new[old, count]
            members[group[place]].append(place)
        for old, count in sorted(new, reverse=True):  # the fewer words taken in, the nearer to the old group
            added, higher = new[old, count], above[old]
            above[old], below[added], above[added] = added, old, higher
            if higher >= 0:
                below[higher] = added
        current = below[current]
    return np.array(out, np.int64)


def _equal_words(codes: np.ndarray, a: int, b: int, step: int) -> int:
    """How many words are equal from places a and b on (a < b), going right (step 1) or left (step -1)."""
    done, size = 0, 32
    while True:
        room = min(size, len(codes) - b - done if step > 0 else a + 1 - done)
        if room <= 0:
            return done
        x, y = a + step * done, b + step * done
        if step < 0:
            x, y = x - room + 1, y - room + 1
        different = np.flatnonzero(codes[x : x + room] != codes[y : y + room])
        if len(different):
            return done + int(different[0] if step > 0 else room - 1 - different[-1])
        done, size = done + room, size * 2


def find_runs(codes: np.ndarray, shortest: int = SHORTEST, repeats: int = REPEATS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run with at least ``shortest`` words and ``repeats`` (2 or more) periods."""
    found: dict[tuple[int, int], int] = {}
    for order in (codes, -codes):
        length = lyndon_lengths(order)
        place = np.arange(len(codes))
        after = place + length
        inside = after < len(codes)
        # The first root of a run with enough periods is followed by another one, unless only two periods are asked for.
        root = np.flatnonzero(inside)
        root = root[codes[root] == codes[after[root]]]
        if repeats > 2:
            root = root[length[after[root]] == length[root]]
        reached: dict[int, int] = {}  # where the latest run of each period ends
        for start, period in zip(root.tolist(), length[root].tolist()):
            if start + period < reached.get(period, 0):
                continue
            more = _equal_words(codes, start, start + period, 1)
            less = _equal_words(codes, start - 1, start - 1 + period, -1) if start else 0
            if more + less >= period:
                reached[period] = start + period + more
                if more + less + period >= max(shortest, repeats * period):
                    found[start - less, period] = more + less + period
    return [(start, found[start, period], period) for start, period in sorted(found)]


def _recurring(codes: np.ndarray, counts: np.ndarray, window: int) -> np.ndarray:
    """Whether each word lies in a window of words that occurs more than once in its document."""
    covered = np.zeros(len(codes) + 1, np.int64)
    names = window_names(codes, window)
    if len(names):
        documents = segment_ids(counts)
        inside = np.flatnonzero(documents[: len(names)] == documents[window - 1 :])
        names = mix(names[inside], documents[inside].astype(np.uint64))
        order = np.argsort(names)
        same = names[order[1:]] == names[order[:-1]]
        twice = inside[order[np.append(same, False) | np.append(False, same)]] if len(order) else order
        np.add.at(covered, twice, 1)
        np.add.at(covered, twice + window, -1)
    return np.cumsum(covered[:-1]) > 0


def chunk_runs(documents: list[list[bytes]], shortest: int = SHORTEST, repeats: int = REPEATS) -> list[list[tuple[int, int, int]]]:
    """The runs of each document, given as its words."""
    codes = WordCodes().encode(documents).astype(np.int64)
    counts = np.fromiter(map(len, documents), np.int64, len(documents))
    starts = np.cumsum(counts) - counts
    out: list[list[tuple[int, int, int]]] = [[] for _ in documents]
    held = _recurring(codes, counts, -(-shortest * (repeats - 1) // repeats))
    owner = segment_ids(counts)
    places = np.flatnonzero(held)
    if not len(places):
        return out
    # Stretches of recurring words side by side, with a code of its own after each, so that no run crosses over.
    last = np.append((np.diff(places) > 1) | (np.diff(owner[places]) > 0), True)
    ends = np.flatnonzero(last) + 1
    joined = np.insert(codes[places], ends, len(codes) + np.arange(len(ends)))
    where = np.insert(places, ends, -1)
    for start, length, period in find_runs(joined, shortest, repeats):
        document = owner[where[start]]
        out[document].append((int(where[start] - starts[document]), length, period))
    return out


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that come after the first period of a run."""
    if not runs:
        return words
    dropped = np.zeros(len(words), bool)
    for start, length, period in runs:
        dropped[start + period : start + length] = True
    return [words[i] for i in np.flatnonzero(~dropped)]


def periodic_runs(docs: DataFrame, shortest: int = SHORTEST, repeats: int = REPEATS) -> DataFrame:
    """(doc_id, runs, text): each document's runs as (start, length, period) in words, and its collapsed text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for part, texts in text_chunks(batches):
            documents = [t.split() for t in texts]
            runs = chunk_runs(documents, shortest, repeats)
            left = [b" ".join(collapse(d, r)).decode() for d, r in zip(documents, runs)]
            own = [[dict(zip(("start", "length", "period"), r)) for r in rs] for rs in runs]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(own, kind), pa.array(left, pa.string())], names=["doc_id", "runs", "text"])

    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string"
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, schema)


def run_report(docs: DataFrame, shortest: int = SHORTEST, repeats: int = REPEATS) -> DataFrame:
    """Per document the number of runs, the run that repeats most often, and checksums of all runs and of the text left.

    Which run repeats most is decided by exact fractions, then by the smaller start and period.
    """
    # Numerators over a common denominator would overflow; a / b > c / d is a * d > c * b, here in decimals.
    more = "cast(a.length as decimal(19)) * b.period"
    less = "cast(b.length as decimal(19)) * a.period"
    best = f"array_sort(runs, (a, b) -> case when {more} > {less} then -1 when {more} < {less} then 1 " \
           "else cast(sign(if(a.start = b.start, a.period - b.period, a.start - b.start)) as int) end)"
    lines = "array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')"
    return periodic_runs(docs, shortest, repeats).selectExpr(
        "doc_id", "cast(size(runs) as long) n_runs", "text", f"sha2({lines}, 256) runs_sha256", f"get({best}, 0) best"
    ).selectExpr(
        "doc_id", "n_runs", "best.start", "best.length", "best.period", "1000 * best.length div best.period exponent_milli",
        "runs_sha256", "sha2(text, 256) collapsed_sha256",
    )
