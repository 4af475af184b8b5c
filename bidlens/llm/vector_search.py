"""Nearest neighbours by cosine with a tree of k-means centres.

A bounded sample of the vectors is split by k-means, and each part again, until the parts are small: a tree whose
leaves are regions.  Every vector is then filed under the leaf that it reaches by taking the nearest centre at
each step.  A query goes through the tree best bin first: a priority queue holds the centres seen so far, the one
nearest to the query is opened next, and leaves come out roughly by nearness.  How many leaves to visit is
measured, not guessed: for some trial queries all vectors are compared, and visits widen until the leaves visited
hold the wanted share of the true neighbours.

Inside the leaves every vector is compared, in double precision.  Leaves with many rows or many queries are cut
into tiles, so no task holds more than ``TILE_ROWS`` vectors and ``TILE_QUERIES`` queries of one leaf.

Vectors that are null, empty, all zero, or hold null, NaN or infinite components take no part, nor do rows without
a vec_id and vectors of another length than most.  Repeated rows are found as often as they occur.  Equal scores
go to the smaller vec_id.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidlens.session import stored

NEIGHBOURS = 5
RECALL = 0.97
# Vectors that the tree is made from, and trial queries that visits are measured with.
SAMPLE_ROWS = 20_000
TRIALS = 200
# Rows that a leaf should hold, as far as the sample allows so many leaves.
LEAF_ROWS = 500
LEAST_SAMPLE_IN_LEAF = 8
BRANCHES = 16
TILE_ROWS = 20_000
TILE_QUERIES = 5_000
FOUND = "query_id long, vec_id long, score double"


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row of doubles for each vector."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True)  # first, so that no square overflows or vanishes
    return x / np.sqrt((x * x).sum(1, keepdims=True))


@dataclass(frozen=True)
class CentreTree:
    """Node 0 is the root; ``children`` of a leaf is empty."""

    centres: np.ndarray
    children: list[np.ndarray]

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        """The leaf that each unit vector reaches."""
        out, waiting = np.zeros(len(x), np.int32), [(0, np.arange(len(x)))]
        while waiting:
            node, rows = waiting.pop()
            below = self.children[node]
            if not len(below):
                out[rows] = node
                continue
            nearest = (x[rows] @ self.centres[below].T).argmax(1)
            waiting += [(int(below[k]), rows[nearest == k]) for k in np.unique(nearest)]
        return out

    def leaves_by_nearness(self, vector: np.ndarray) -> Iterator[int]:
        """All leaves, best bin first."""
        queue = [(0.0, 0)]
        while queue:
            node = heappop(queue)[1]
            below = self.children[node]
            if not len(below):
                yield node
            for near, child in zip((self.centres[below] @ vector).tolist(), below.tolist()):
                heappush(queue, (-near, child))


def _k_means(x: np.ndarray, k: int, rng: np.random.Generator, steps: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """(centres, nearest centre of each row) of unit vectors."""
    centres = x[rng.choice(len(x), k, replace=False)]
    for _ in range(steps):
        own = (x @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, x)
        length = np.sqrt((sums * sums).sum(1, keepdims=True))
        centres = np.where(length > 1e-12, sums / np.maximum(length, 1e-12), centres)
    return centres, (x @ centres.T).argmax(1)


def grow_tree(x: np.ndarray, leaf_rows: int, branches: int = BRANCHES, seed: int = 1) -> CentreTree:
    """Split unit vectors by k-means until no part has more than ``leaf_rows`` of them or a part cannot be split."""
    rng = np.random.default_rng(seed)
    centres, children, waiting = [np.zeros(x.shape[1])], [np.zeros(0, np.int64)], [(0, np.arange(len(x)))]
    while waiting:
        node, rows = waiting.pop()
        if len(rows) <= leaf_rows:
            continue
        found, own = _k_means(x[rows], min(branches, -(-len(rows) // leaf_rows)), rng)
        used = np.unique(own)
        if len(used) < 2:
            continue
        children[node] = len(centres) + np.arange(len(used))
        waiting += [(len(centres) + i, rows[own == k]) for i, k in enumerate(used)]
        centres += list(found[used])
        children += [np.zeros(0, np.int64)] * len(used)
    return CentreTree(np.array(centres), children)


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the rows that take part."""
    rows = vectors.selectExpr("cast(vec_id as long) vec_id", "embedding").where(
        "vec_id is not null and exists(embedding, x -> x != 0)"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    usual = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("embedding") == (usual.length if usual else 0))


def _best(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pa.Table:
    """The k vectors nearest to each query, never the query's own row: positions in both inputs and the score."""
    lengths, query_lengths = np.sqrt((x * x).sum(1)), np.sqrt((queries * queries).sum(1))
    scaled, out = _unit(x), []
    step = max(1, 4_000_000 // max(1, len(x)))
    for at in range(0, len(queries), step):
        near = _unit(queries[at : at + step]) @ scaled.T
        keep = min(k + 1, len(x))
        limit = np.partition(near, len(x) - keep, axis=1)[:, len(x) - keep] - 1e-9
        for i, row in enumerate(near, at):
            # Rounding may set equal vectors apart in the product, so all close ones are measured again, each alike.
            close = np.flatnonzero(row >= limit[i - at])
            close = close[ids[close] != query_ids[i]]
            score = (x[close] * queries[i]).sum(1) / (lengths[close] * query_lengths[i])
            order = np.lexsort((ids[close], -score))[:k]
            out.append((np.full(len(order), i), close[order], score[order]))
    return tuple(map(np.concatenate, zip(*out))) if out else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))


def _top(found: DataFrame, k: int) -> DataFrame:
    """The k best rows of each query, with their rank."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _visits(index: DataFrame, trials: tuple[np.ndarray, np.ndarray], tree: CentreTree, k: int, recall: float) -> int:
    """The least number of leaves that holds the wanted share of the trial queries' true neighbours."""
    ids, vectors = trials

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy()
            query, row, score = _best(own, _matrix(batch.column(1)), ids, vectors, k)
            leaf = batch.column(2).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(own[row]), pa.array(score), leaf], names=["query_id", "vec_id", "score", "leaf"])

    true = _top(index.select("vec_id", "embedding", "leaf").mapInArrow(run, FOUND + ", leaf int"), k).select("query_id", "leaf").collect()
    held = {i: [] for i in ids.tolist()}
    for r in true:
        held[r.query_id].append(r.leaf)
    depths = []
    for i, vector in zip(ids.tolist(), _unit(vectors)):
        place = {leaf: n for n, leaf in enumerate(tree.leaves_by_nearness(vector), 1)}
        depths += [place[leaf] for leaf in held[i]]
    return int(np.quantile(depths, recall, method="higher")) if depths else 1


def _to_leaves(queries: DataFrame, tree: CentreTree, sizes: dict[int, int], visits: int, k: int) -> DataFrame:
    """(query_id, embedding, leaf): a row for each leaf that a query visits; visits go on until k rows can be found."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, leaf = [], []
            for i, vector in enumerate(_unit(_matrix(batch.column(1)))):
                seen = rows = 0
                for node in tree.leaves_by_nearness(vector):
                    seen += 1
                    if node in sizes:
                        row.append(i)
                        leaf.append(node)
                        rows += sizes[node]
                    if seen >= visits and rows > k:
                        break
            yield pa.RecordBatch.from_arrays([*(c.take(pa.array(row, pa.int64())) for c in batch.columns), pa.array(leaf, pa.int32())], names=["query_id", "embedding", "leaf"])

    kind = queries.schema["embedding"].dataType.simpleString()
    return queries.select(F.col("vec_id").alias("query_id"), "embedding").mapInArrow(run, f"query_id long, embedding {kind}, leaf int")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, recall: float = RECALL) -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows of ``vectors`` found nearest to each row of ``queries``.

    Both have vec_id and embedding; a row with the query's own vec_id is not its neighbour.  ``recall`` is the share
    of true neighbours to be found, as measured on ``TRIALS`` queries.
    """
    rows, queries = usable(vectors), usable(queries)
    kind = rows.schema["embedding"].dataType.simpleString()
    count = rows.count()
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).select("embedding").toArrow()["embedding"]
    trials = queries.orderBy(F.xxhash64("vec_id", F.lit(1))).limit(TRIALS).toArrow()
    if not count or not trials.num_rows:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    in_leaf = max(LEAST_SAMPLE_IN_LEAF, LEAF_ROWS * min(count, SAMPLE_ROWS) // count)
    tree = grow_tree(_unit(_matrix(sample)), in_leaf)

    def file(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("leaf", pa.array(tree.leaf_of(_unit(_matrix(batch.column(1))))))

    index = stored(rows.mapInArrow(file, f"vec_id long, embedding {kind}, leaf int"), "vector-index")
    sizes = {r.leaf: r["count"] for r in index.groupBy("leaf").count().collect()}  # a row for each leaf of the tree
    visits = _visits(index, (trials["vec_id"].to_numpy(), _matrix(trials["embedding"])), tree, k, recall)
    asked = stored(_to_leaves(queries, tree, sizes, visits, k), "leaf-visits")

    def cut(rows: DataFrame, name: str, limit: int) -> DataFrame:
        return rows.groupBy("leaf").agg(F.ceil(F.count("*") / limit).cast("int").alias(name))

    tiles = F.broadcast(cut(index, "blocks", TILE_ROWS).join(cut(asked, "chunks", TILE_QUERIES), "leaf"))
    left = asked.join(tiles, "leaf").select(
        "query_id", "embedding", "leaf", F.pmod(F.xxhash64("query_id"), "chunks").cast("int").alias("chunk"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    )
    right = index.join(tiles, "leaf").select(
        "vec_id", "embedding", "leaf", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk")
    )

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        query_ids, ids = left["query_id"].to_numpy(), right["vec_id"].to_numpy()
        if not len(query_ids) or not len(ids):
            query = row = score = np.zeros(0)
        else:
            query, row, score = _best(ids, _matrix(right["embedding"]), query_ids, _matrix(left["embedding"]), k)
        query, row = query.astype(np.int64), row.astype(np.int64)
        return pa.table({"query_id": pa.array(query_ids[query], pa.int64()), "vec_id": pa.array(ids[row], pa.int64()), "score": pa.array(score, pa.float64())})

    tile = ["leaf", "block", "chunk"]
    found = left.groupBy(*tile).cogroup(right.groupBy(*tile)).applyInArrow(compare, FOUND)
    return _top(found, k).select("query_id", "rank", "vec_id", "score")
