"""Importance resampling: draw the documents that look most like a target collection.

A text's features are its runs of one to ``longest`` consecutive words.  Each is hashed into a bucket, and one
histogram over all documents and one over the target tell how much more usual a bucket is in the target: its
gain.  A document weighs the mean gain of its features.  Weights plus Gumbel noise, fixed by the seed and the
document's id, give scores, and the highest ones are drawn, which samples without replacement in proportion to
the weights' exponentials.

Words come from the tokenizers library's Split step, which is not trained: it cuts the text, with A-Z in lower
case, at white space, punctuation and other ASCII marks, and tells each word's offsets.  Texts are cut once; the
buckets of their features are stored and read for the histogram and for the weights.

A null or empty text has no features and weighs 0.  Rows without a doc_id are weighed but have no score and are
never drawn.  Repeated rows are each drawn by themselves.  An empty target leaves only smoothing in the gains.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from bidlens.llm.words import text_chunks
from bidlens.session import stored

# ASCII characters that are no part of a word: all but digits and a-z.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
LONGEST = 2
# Documents with fewer words are not drawn.
LEAST_WORDS = 20
PERCENT = 25
SEED = 7


def word_splitter() -> pre_tokenizers.Split:
    """Cuts a text into words with their offsets."""
    return pre_tokenizers.Split(Regex(BETWEEN_WORDS), behavior="removed")


def windows(words: list[tuple[str, tuple[int, int]]], longest: int) -> Iterator[tuple[int, int, int]]:
    """(start, end, CRC of its words joined by one space) for each run of 1 to ``longest`` words; offsets are the text's own."""
    for size in range(1, longest + 1):
        for first, last, code in zip(words, words[size - 1 :], _codes([w.encode() for w, _ in words], size)[-1]):
            yield first[1][0], last[1][1], code


def _codes(words: list[bytes], longest: int) -> list[list[int]]:
    """The CRC of every run of 1, 2, ... ``longest`` words; a run's code goes on from that of the run without its last word."""
    out = [list(map(crc32, words))]
    for size in range(2, longest + 1):
        out.append(list(map(crc32, words[size - 1 :], map(crc32, repeat(b" "), out[-1]))))
    return out


def hashed_features(docs: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS) -> DataFrame:
    """(doc_id, n_words, n_features, buckets): the bucket of each feature as unsigned 32-bit, or 16-bit where they fit."""
    kind = "<u2" if buckets <= 1 << 16 else "<u4"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = word_splitter().pre_tokenize_str
        for part, texts in text_chunks(batches):
            n_words, sizes, found = [], [], []
            for text in texts:
                words = [w.encode() for w, _ in split(text.lower().decode())]  # lower() of bytes changes A-Z only
                codes = np.array([c for run in _codes(words, longest) for c in run], np.uint32)
                n_words.append(len(words))
                sizes.append(len(codes))
                found.append((codes % np.uint32(buckets)).astype(kind).tobytes())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(n_words, pa.int64()), pa.array(sizes, pa.int64()), pa.array(found, pa.binary())],
                names=["doc_id", "n_words", "n_features", "buckets"],
            )

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long, n_words long, n_features long, buckets binary")


def histogram(features: DataFrame, buckets: int = BUCKETS) -> list[int]:
    """How often each bucket occurs; what reaches the driver is one number for each."""
    kind = "<u2" if buckets <= 1 << 16 else "<u4"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for data in batch.column(0).to_pylist():
                total += np.bincount(np.frombuffer(data, kind), minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen])], names=["bucket", "n"])

    counts = [0] * buckets
    for row in features.select("buckets").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def gains(corpus: list[int], target: list[int]) -> np.ndarray:
    """Per bucket, a thousand times the log of its share in the target over its share in the corpus, each count raised by one."""
    size = len(corpus)
    all_corpus, all_target = float(sum(corpus) + size), float(sum(target) + size)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target))) for s, t in zip(corpus, target)], np.int64)


def weighed(features: DataFrame, gain: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight): the mean gain of each document's features, rounded down."""
    kind = "<u2" if len(gain) <= 1 << 16 else "<u4"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.frombuffer(data, kind) for data in batch.column(3).to_pylist()]
            weight = [int(gain[b].sum()) // len(b) if len(b) else 0 for b in own]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(weight, pa.int64())], names=["doc_id", "n_words", "n_features", "weight"])

    return features.select("doc_id", "n_words", "n_features", "buckets").mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def ranked(rows: DataFrame) -> DataFrame:
    """``rows`` with their rank by score, highest first, ties to the smaller doc_id; every task sorts its own range of scores."""
    order = [F.desc("score"), F.asc("doc_id")]
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "scores")
    # The upper bits of a place number the task, the lower 33 the row in it.
    tasks = placed.groupBy(F.shiftright("place", 33).alias("task")).agg(F.count("*").alias("n"))
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = tasks.select("task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return placed.join(F.broadcast(tasks), F.shiftright("place", 33) == F.col("task")).select(*rows.columns, rank.alias("rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED, least_words: int = LEAST_WORDS,
             longest: int = LONGEST, buckets: int = BUCKETS) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every document; rank is null for those not drawn.

    ``percent`` of the documents with at least ``least_words`` words are drawn.  ``target`` has a column ``text``.
    """
    features = stored(hashed_features(docs, longest, buckets), "features")
    wanted = hashed_features(target.select(F.lit(None).alias("doc_id"), "text"), longest, buckets)
    weights = weighed(features, gains(histogram(features, buckets), histogram(wanted, buckets)))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = stored(weights.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(share)))), "weights")
    able = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    drawn = scored.where(able).count() * percent // 100
    first = ranked(scored.where(able)).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = scored.where(~able).withColumn("rank", F.lit(None).cast("long"))
    return first.unionByName(rest).select("doc_id", "n_features", "weight", "score", "rank")


def drawn_documents(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, all columns, whose doc_id is drawn; ``options`` are those of ``resample``."""
    return docs.join(resample(docs, target, **options).where("rank is not null").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)
