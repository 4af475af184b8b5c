"""Token-id files compressed with a range asymmetric numeral system.

A file holds blocks; a block holds whole documents in ascending doc_id order.
Its ids form segments that are coded on their own, each by many interleaved
coders, so numpy decodes a step of all of them at once.  All blocks share one
static frequency table, taken from every document.  A block's checkpoints say
where each segment begins, and a checksum per segment is compared when it is
read, so any segment of any block can be decoded alone and in parallel.

Files are Parquet, written and read by Spark: ``blocks`` with one row per block, and ``frequencies`` with how often
each id occurs, from which any later session makes the same table.  A null or
empty text is its end id alone.  Repeated rows are written as often as they occur.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidlens.session import stored
from bidlens.llm.token_ids import encoder
from bidlens.llm.words import text_chunks

END_ID = 2
SEGMENT_IDS = 1 << 18
LANES = 1024
LOW = np.uint64(1 << 31)  # coder states stay between this and 2^63
WORD = np.uint64(32)


class DamagedBlock(ValueError):
    """A segment's ids do not match its checksum."""


@dataclass(frozen=True)
class FrequencyTable:
    """Shares of 2^bits for each id, in proportion to its count, at least one for each id that occurs."""

    bits: int
    share: np.ndarray
    begin: np.ndarray
    owner: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> FrequencyTable:
        seen = np.flatnonzero(counts)
        bits = max(12, int(len(seen)).bit_length() + 5)
        share = np.zeros(len(counts), np.int64)
        if len(seen):
            share[seen] = np.maximum(1, counts[seen] * float(1 << bits) // counts.sum())
            over = int(share.sum()) - (1 << bits)
            for i in seen[np.argsort(-share[seen], kind="stable")]:  # the most frequent ids settle the rounding
                change = min(over, int(share[i]) // 2) if over > 0 else over
                share[i] -= change
                over -= change
                if not over:
                    break
        begin = np.cumsum(share) - share
        return cls(bits, share.astype(np.uint64), begin.astype(np.uint64), np.repeat(np.arange(len(counts), dtype=np.uint32), share))


def encode_segment(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """The final coder states, then the 32-bit words in the order in which decoding asks for them."""
    state = np.full(min(LANES, len(ids)), LOW)
    bits, words = np.uint64(table.bits), []
    share, begin = table.share[ids], table.begin[ids]
    for at in reversed(range(0, len(ids), LANES)):
        f = share[at : at + LANES]
        x = state[: len(f)]
        full = x >= f << (np.uint64(63) - bits)
        words.append(x[full].astype("<u4"))  # the low half
        x = np.where(full, x >> WORD, x)
        whole, rest = np.divmod(x, f)
        state[: len(f)] = (whole << bits) + rest + begin[at : at + LANES]
    return state.astype("<u8").tobytes() + b"".join(w.tobytes() for w in reversed(words))


def decode_segment(data: bytes, count: int, table: FrequencyTable) -> np.ndarray:
    lanes = min(LANES, count)
    state = np.frombuffer(data, "<u8", lanes).copy()
    words = np.frombuffer(data, "<u4", offset=8 * lanes).astype(np.uint64)
    out, read = np.empty(count, np.uint32), 0
    bits, mask = np.uint64(table.bits), np.uint64((1 << table.bits) - 1)
    for at in range(0, count, LANES):
        x = state[: count - at]
        slot = x & mask
        ids = table.owner[slot]
        out[at : at + LANES] = ids
        x = table.share[ids] * (x >> bits) + slot - table.begin[ids]
        low = np.flatnonzero(x < LOW)
        x[low] = (x[low] << WORD) | words[read : read + len(low)]
        read += len(low)
        state[: count - at] = x
    return out


def encode_block(ids: np.ndarray, table: FrequencyTable) -> tuple[bytes, list[int], list[int]]:
    """(payload, where each segment begins in it, each segment's checksum)."""
    payload, places, sums = [], [0], []
    for at in range(0, len(ids), SEGMENT_IDS):
        segment = ids[at : at + SEGMENT_IDS]
        payload.append(encode_segment(segment, table))
        places.append(places[-1] + len(payload[-1]))
        sums.append(zlib.crc32(segment.astype("<u4")))
    return b"".join(payload), places[:-1], sums


def decode_block(payload: bytes, places: list[int], sums: list[int], count: int, table: FrequencyTable) -> np.ndarray:
    out = np.empty(count, "<u4")
    for k, (begin, end) in enumerate(zip(places, [*places[1:], len(payload)])):
        at = k * SEGMENT_IDS
        ids = decode_segment(payload[begin:end], min(SEGMENT_IDS, count - at), table)
        if zlib.crc32(ids.astype("<u4")) != sums[k]:
            raise DamagedBlock(f"segment {k}")
        out[at : at + len(ids)] = ids
    return out


def _tokenised(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Blocks of uncoded ids in doc_id order, with the number of times each id occurs in them."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(tokenizer), TaskContext.get().partitionId()
        kind = "<u2" if max(encode.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
        for block, (rows, texts) in enumerate(text_chunks(batches)):
            ids, sizes = encode.encode(texts)
            ids = np.insert(ids, np.cumsum(sizes), end_id)
            row = (part, block, len(ids), rows.column(0).to_pylist(), (sizes + 1).tolist(), ids.astype(kind).tobytes(), np.bincount(ids).astype("<u4").tobytes())
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names=["part", "block", "n_ids", "doc_ids", "sizes", "ids", "counts"])

    ordered = docs.selectExpr("cast(doc_id as long) doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    schema = "part int, block int, n_ids long, doc_ids array<long>, sizes array<long>, ids binary, counts binary"
    return stored(ordered.mapInArrow(run, schema), "token-ids")


def _count_ids(blocks: DataFrame) -> DataFrame:
    """(id, n) for each id that occurs."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for counts in batch.column(0).to_pylist():
                own = np.frombuffer(counts, "<u4").astype(np.int64)
                total = np.pad(total, (0, max(0, len(own) - len(total))))
                total[: len(own)] += own
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["id", "n"])

    return blocks.select("counts").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def read_frequencies(spark: SparkSession, path: str) -> FrequencyTable:
    """The table that the files in ``path`` were written with; what reaches the driver is one count per id of the vocabulary."""
    counted = spark.read.parquet(os.path.join(path, "frequencies")).toPandas()
    counts = np.zeros(int(counted["id"].max()) + 1 if len(counted) else 0, np.int64)
    counts[counted["id"].to_numpy(np.int64)] = counted["n"].to_numpy(np.int64)
    return FrequencyTable.of(counts)


def write_ids(docs: DataFrame, tokenizer: str, path: str, end_id: int = END_ID) -> None:
    """Encode every text, append ``end_id``, and write the coded files to ``path``."""
    blocks = _tokenised(docs, tokenizer, end_id)
    _count_ids(blocks).coalesce(1).write.parquet(os.path.join(path, "frequencies"))
    table = read_frequencies(docs.sparkSession, path)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))  # one row per task
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    inside = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("part", "block", F.coalesce(F.sum("n_ids").over(inside), F.lit(0)).alias("inside")).join(parts, "part")
    placed = blocks.drop("counts").join(starts, ["part", "block"]).selectExpr(
        "part", "block", "part_start + inside as start", "n_ids", "doc_ids", "sizes", "ids"
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                count, data = batch.column(3)[i].as_py(), batch.column(6)[i].as_py()
                payload, places, sums = encode_block(np.frombuffer(data, f"<u{len(data) // count}"), table)
                columns = [batch.column(k).slice(i, 1) for k in range(6)]
                columns += [pa.array([places], pa.list_(pa.int64())), pa.array([sums], pa.list_(pa.int64())), pa.array([payload], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "block", "start", "n_ids", "doc_ids", "sizes", "places", "sums", "payload"])

    schema = "part int, block int, start long, n_ids long, doc_ids array<long>, sizes array<long>, places array<long>, sums array<long>, payload binary"
    placed.mapInArrow(run, schema).write.option("compression", "none").parquet(os.path.join(path, "blocks"))


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, decoded from the files in ``path``."""
    table, blocks = read_frequencies(spark, path), spark.read.parquet(os.path.join(path, "blocks"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, count, doc_ids, sizes, places, sums, payload in zip(*(c.to_pylist() for c in batch.columns)):
                ids = decode_block(payload, places, sums, count, table)
                ends = np.cumsum(sizes)
                begins = ends - sizes
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(begins.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(start + begins), pa.array(sizes, pa.int64()), pa.array(crc, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return blocks.select("start", "n_ids", "doc_ids", "sizes", "places", "sums", "payload").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
