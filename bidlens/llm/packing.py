"""Packing of tokenised documents into sequences of bounded length by local search.

Documents longer than a sequence are cut; every other one stays whole.  Pieces
are dealt evenly over tasks.  Each task fills its sequences best-fit first and
then searches among underfull ones: it moves a document, exchanges one for one,
or two for one, always so that the fuller sequence gets fuller, which raises the
sum of squared fills, until the emptiest sequences are empty.

A null or empty text is its end token alone.  Repeated rows are packed as often
as they occur.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from bidlens.llm.token_ids import encoder
from bidlens.llm.words import text_chunks
from bidlens.session import checkpointed

SEQUENCE_TOKENS = 2048
END_ID = 0
# Pieces that one task packs; every task may leave one sequence partly empty.
TASK_PIECES = 50_000
# The search ends after so many emptiest sequences in a row that it could not empty.
PATIENCE = 50
PIECES = ["doc_id", "piece", "start", "length", "ids_crc32"]


def cut_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID, remember: bool = True) -> DataFrame:
    """PIECES of every document: its ids and the end id, cut only where they exceed ``size``.

    With ``remember`` a worker keeps the ids of the words it met for its next task.  That saves time but holds
    some 300 MB in each idle worker, so jobs with other steps after or beside this one turn it off.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for part, texts in text_chunks(batches):
            ids, counts = encode(texts)
            doc_ids, end, rows = part.column(0).to_pylist(), 0, []
            for doc_id, count in zip(doc_ids, counts.tolist()):
                own = np.append(ids[end : end + count], end_id).astype("<u4")
                end += count
                for piece, start in enumerate(range(0, len(own), size)):
                    cut = own[start : start + size]
                    rows.append((doc_id, piece, start, len(cut), zlib.crc32(cut)))
            columns = zip(*rows) if rows else [[]] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=PIECES)
        if not remember:
            encoder.cache_clear()

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def best_fit(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Longest first, each into the sequence that it fills best."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0  # bit r is set if a sequence has room r
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fits = rooms >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            target = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, target = size, len(bins)
            bins.append([])
        bins[target].append(item)
        if room > length:
            by_room[room - length].append(target)
            rooms |= 1 << (room - length)
    return bins


def local_search(lengths: np.ndarray, bins: list[list[int]], size: int, patience: int = PATIENCE) -> list[list[int]]:
    """Empty underfull sequences by moves and exchanges that raise the sum of squared fills."""
    fill = np.array([lengths[b].sum() for b in bins], np.int64)
    least, count, failed = -(-int(lengths.sum()) // size), len(bins), 0
    where = np.zeros(len(lengths), np.int64)
    for k, items in enumerate(bins):
        where[items] = k
    open_items = np.flatnonzero(fill[where] < size)
    given_up = fill >= size
    while count > least and failed < patience and not given_up.all():
        source = int(np.where(given_up, size + 1, fill).argmin())
        while bins[source]:
            step = _best_step(lengths, bins, fill, where, open_items, source, size)
            if step is None:
                break
            gone, target, back = step
            for item in gone:
                bins[source].remove(item)
                bins[target].append(item)
                where[item] = target
            if back is not None:
                bins[target].remove(back)
                bins[source].append(back)
                where[back] = source
            moved = int(lengths[list(gone)].sum()) - (0 if back is None else int(lengths[back]))
            fill[source] -= moved
            fill[target] += moved
        given_up[source] = True
        if bins[source]:
            failed += 1
        else:
            fill[source] = size  # no longer a place to move to
            count, failed = count - 1, 0
    return [b for b in bins if b]


def _best_step(lengths, bins, fill, where, open_items, source, size):
    """(documents to move, where to, document to take back or None) that fills a fuller sequence the most."""
    room = size - fill
    other = (fill >= fill[source]) & (fill < size)
    other[source] = False
    best, step = 0, None
    # Only the total length of what moves counts, so two documents of each length stand for all, and one group for each total.
    alike: dict[int, list[int]] = {}
    for item in bins[source]:
        alike.setdefault(int(lengths[item]), []).append(item)
    some = [i for own in alike.values() for i in own[:2]]
    groups = {}
    for gone in chain(((i,) for i in some), combinations(some, 2)):
        groups.setdefault(int(lengths[list(gone)].sum()), gone)
    targets = np.flatnonzero(other)
    if not len(targets):
        return None
    widest = int(targets[room[targets].argmax()])
    held = open_items[other[where[open_items]]]
    held_length, held_room = lengths[held], room[where[held]]
    for total, gone in groups.items():
        if best < total <= room[widest]:
            best, step = total, (gone, widest, None)
        gain = total - held_length
        gain[(gain > held_room) | (gain <= best)] = 0
        if len(gain) and gain.max() > best:
            at = int(gain.argmax())
            best, step = int(gain[at]), (gone, int(where[held[at]]), int(held[at]))
    return step


def pack(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID, remember: bool = True) -> DataFrame:
    """PIECES of every document with the sequence_id and the offset where each stands."""
    pieces = checkpointed(cut_documents(docs, tokenizer, size, end_id, remember))
    tasks = -(-pieces.count() // TASK_PIECES) or 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), schema) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        lengths = table.column("length").to_numpy()
        bins = local_search(lengths, best_fit(lengths, size), size)
        order = np.fromiter((i for b in bins for i in b), np.int64, len(lengths))
        sequence = np.repeat(np.arange(len(bins)), list(map(len, bins)))
        ends = np.cumsum(lengths[order])
        begins = ends - lengths[order]
        offset = begins - begins[np.searchsorted(sequence, sequence)]
        out = table.take(pa.array(order)).append_column("sequence_id", pa.array(sequence + (TaskContext.get().partitionId() << 32)))
        yield from out.append_column("offset", pa.array(offset)).combine_chunks().to_batches()

    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
    return pieces.repartition(tasks).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
