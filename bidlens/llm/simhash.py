"""SimHash near-duplicate detection with multi-index hashing.

A text becomes one 64-bit fingerprint of its word shingles.  Fingerprints link
when they differ in few bits, and linked fingerprints form groups.  To find the
links, each fingerprint is cut into two halves: if two fingerprints differ in at
most d bits, one of their halves differs in at most d // 2.  So each half looks
up every value of that small Hamming ball in the table of halves, and the whole
distance is checked on what it finds.

Equal fingerprints are merged before the search, so a large group of copies
costs one lookup.  Null and empty texts have fingerprint zero and link like any
other.  Repeated rows stay as rows of their own with equal results.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.operators.components import connected_components
from bidlens.llm.words import text_chunks

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42


def shingle_hashes(text: bytes, length: int) -> list[int]:
    """XXH64 of each run of ``length`` lower-cased words joined by spaces; a shorter text is one run."""
    words = text.lower().split()
    if not words:
        return []
    joined = b" ".join(words)
    if len(words) <= length:
        return [xxhash.xxh64_intdigest(joined, SEED)]
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(sizes)
    starts = (ends - sizes)[: len(words) - length + 1]
    runs = map(joined.__getitem__, map(slice, starts.tolist(), (ends[length - 1 :] - 1).tolist()))
    return list(map(xxhash.xxh64_intdigest, runs, repeat(SEED)))


def fingerprints(texts: list[bytes], length: int = SHINGLE_WORDS) -> np.ndarray:
    """A bit is set where more than half of a text's shingle hashes have it."""
    out = np.zeros(len(texts), np.uint64)
    for i, text in enumerate(texts):
        hashes = np.array(shingle_hashes(text, length), np.uint64)
        if len(hashes):
            bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
            out[i] = np.packbits(2 * bits.sum(0, dtype=np.int64) > len(hashes)).view(np.uint64)[0]
    return out


def document_fingerprints(docs: DataFrame, length: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits, text_hash) for every row; bits is the fingerprint as a signed 64-bit number, text_hash Spark's xxhash64."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_chunks(batches):
            hashes = np.array([xxhash.xxh64_intdigest(t, SEED) for t in texts], np.uint64)
            columns = [fingerprints(texts, length).view(np.int64), hashes.view(np.int64)]
            yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, columns)], names=["doc_id", "bits", "text_hash"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long, bits long, text_hash long")


def _halves() -> Column:
    return F.posexplode(F.array(F.expr("bits & 4294967295"), F.expr("shiftrightunsigned(bits, 32)"))).alias("half", "value")


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): distinct fingerprints of ``prints`` (bits) that differ in at most ``max_bits`` bits."""
    table = prints.select("bits").distinct().select("bits", _halves())
    masks = [sum(1 << k for k in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(32), n)]
    # Of two different halves only the larger one asks; equal halves ask once, from the smaller fingerprint.
    probes = (
        table.select("half", "value", F.col("bits").alias("a"), F.explode(F.array(*map(F.lit, masks))).alias("mask"))
        .where("mask = 0 or (value ^ mask) < value")
        .selectExpr("half", "value ^ mask as value", "a", "mask = 0 as same")
    )
    found = probes.join(table.withColumnRenamed("bits", "b").hint("merge"), ["half", "value"])
    return found.where(f"bit_count(a ^ b) <= {max_bits} and (not same or a < b)").select("a", "b")


def _grouped(prints: DataFrame, max_bits: int) -> DataFrame:
    """(bits, root, component_id) for every distinct fingerprint; root names its group."""
    roots = connected_components(close_pairs(prints, max_bits))
    first = prints.groupBy("bits").agg(F.min("doc_id").alias("first"))
    rooted = first.join(roots.hint("merge"), F.col("bits") == F.col("node"), "left").selectExpr("bits", "first", "coalesce(root, bits) root")
    return rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")).hint("merge"), "root").drop("first")


def group_near_copies(docs: DataFrame, length: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that links reach; null when no document there has an id.
    """
    prints = document_fingerprints(docs, length).checkpoint()
    return prints.join(_grouped(prints, max_bits).hint("merge"), "bits").selectExpr(
        "doc_id", "lower(lpad(hex(bits), 16, '0')) fingerprint", "component_id"
    )


def keep_one_of_each_group(docs: DataFrame, length: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs``, all columns, with one row of each group: that with the smallest doc_id, null ids last."""
    prints = document_fingerprints(docs, length).checkpoint()
    rows = prints.join(_grouped(prints, max_bits).hint("merge"), "bits").groupBy("root", "doc_id", "text_hash").agg(F.count("*").alias("copies"))
    first = rows.groupBy("root").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_hash")).alias("first"))
    marked = rows.join(first.hint("merge"), "root").selectExpr(
        "doc_id _doc", "text_hash _text", "copies", "doc_id <=> first.doc_id and text_hash = first.text_hash chosen"
    ).checkpoint()
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("_text"))
    kept = docs.join(marked.where("not chosen or copies > 1").hint("merge"), same, "left_anti")
    repeated = marked.where("chosen and copies > 1")
    if repeated.isEmpty():
        return kept
    return kept.unionByName(docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))
