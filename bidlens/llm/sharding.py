"""Shards of equal row counts that keep linked documents together, by balanced label propagation.

Documents link when their texts are equal.  A shard's quota is its share of all
rows.  Only a group that no shard could hold is cut beforehand, into as few parts
as fit.

All other linked documents start in a shard given by a hash.  In each round a
group's documents move towards the shard that already holds most of them, as far
as the room there allows: if more rows want in than it has room for, each group
goes with the matching probability, drawn from a hash so that a repeated task
decides alike.  Copies in one shard count as one row with their number, so a round
never moves the documents themselves.

Then the groups settle where they are, the largest first and small ones in
bundles; what finds its shard full goes where it fits best.  Documents without
links fill the shards exactly, so counts differ by one at most.

A null text counts as empty.  Repeated rows are rows of their own.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from bidlens.session import checkpointed

SHARDS = 16
ROUNDS = 4
# Rows numbered by one window task, on average.
BLOCK_ROWS = 100_000
# Small groups of a shard settle in so many bundles; a group with more rows than such a part of a shard settles alone.
BUNDLES = 64
GROUP = ["text_hash", "size"]


def _numbered(rows: DataFrame, keys: list[str], blocks: int, spread: str = "doc_id, text_hash") -> DataFrame:
    """``rows`` with ``number``, gapless from 0 within ``keys``; numbering is split into ``blocks`` parts per key, by ``spread``."""
    rows = rows.withColumn("block", F.expr(f"pmod(xxhash64({spread}, 'block'), {blocks})"))
    counts = rows.groupBy(*keys, "block").agg(F.count("*").alias("n"))
    before = Window.partitionBy(*keys).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    order = Window.partitionBy(*keys, "block").orderBy(*GROUP, "doc_id")
    return (
        rows.withColumn("place", F.row_number().over(order) - 1)
        .join(F.broadcast(offsets), [*keys, "block"])  # keys x blocks rows
        .withColumn("number", F.col("before") + F.col("place"))
        .drop("block", "before", "place")
    )


def _place(units: list[tuple[int, int, int | None]], room: list[int]) -> list[tuple[int, int, int, int]]:
    """(unit, shard, begin, end) for the rows of ``units`` (unit, rows, wanted shard); takes the places from ``room``."""
    pieces = []
    for unit, rows, wanted in sorted(units, key=lambda u: -u[1]):
        begin = 0
        while begin < rows:
            fitting = [s for s, free in enumerate(room) if free >= rows - begin]
            if wanted in fitting:
                shard = wanted
            else:
                shard = min(fitting, key=room.__getitem__) if fitting else room.index(max(room))
            end = min(rows, begin + room[shard])
            room[shard] -= end - begin
            pieces.append((unit, shard, begin, end))
            begin = end
    return pieces


def _settle(rows: DataFrame, pieces: list[tuple[int, int, int, int]], blocks: int, spread: str) -> DataFrame:
    """``rows`` with the shard of their unit's piece; only units in several pieces are numbered."""
    columns = list(zip(*pieces)) or [[]] * 4
    table = rows.sparkSession.createDataFrame(pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("unit", "shard", "begin", "end"), columns)}))
    several = table.groupBy("unit").count().where("count > 1").select("unit")
    whole = rows.join(F.broadcast(table.join(several, "unit", "left_anti")), "unit")  # at most a few thousand pieces
    if len({p[0] for p in pieces}) == len(pieces):
        return whole.drop("unit", "begin", "end")
    cut = _numbered(rows.join(F.broadcast(several), "unit"), ["unit"], blocks, spread)
    parts = cut.join(F.broadcast(table), "unit").where("number >= begin and number < end").drop("number")
    return whole.unionByName(parts).drop("unit", "begin", "end")


def _favourites(votes: DataFrame, turn: int) -> DataFrame:
    """Per group: the shard that holds most of its rows (target), all its rows and those there."""
    return votes.groupBy(*GROUP).agg(
        F.max_by("shard", F.struct("n", F.expr(f"xxhash64(text_hash, shard, {turn})"))).alias("target"),
        F.sum("n").alias("rows"), F.max("n").alias("there"),
    )


def propagate(votes: DataFrame, room: list[int], turn: int) -> DataFrame:
    """One round over ``votes`` (text_hash, size, shard, n): the groups that may go move to their favourite shard."""
    groups = _favourites(votes, turn)
    wanted = groups.groupBy("target").agg(F.sum(F.expr("rows - there")).alias("coming"), F.sum("there").alias("staying"))
    free = f"array({', '.join(f'{n}L' for n in room)})[target]"
    quota = wanted.selectExpr("target", f"greatest(0, {free} - staying) / greatest(coming, 1) as chance")
    going = groups.join(F.broadcast(quota), "target").selectExpr(  # one row per shard
        *GROUP, f"if(pmod(xxhash64(text_hash, {turn}), 1000000) < 1000000 * chance, target, null) as target"
    )
    moved = votes.join(going, GROUP).withColumn("shard", F.coalesce("target", "shard"))
    return moved.groupBy(*GROUP, "shard").agg(F.sum("n").alias("n"))


def _numbered_groups(groups: list[Row], spark: SparkSession) -> DataFrame:
    """A small table of ``groups`` (fewer than shards * BUNDLES), each a unit of its own."""
    columns = {n: pa.array([g[n] for g in groups], pa.int64()) for n in GROUP} | {"unit": pa.array(range(len(groups)), pa.int64())}
    return F.broadcast(spark.createDataFrame(pa.table(columns)))


def assign_shards(docs: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard) for every row of ``docs`` (doc_id, text).

    size is the text's bytes plus one; the law is ``rows``: shard counts differ by one at most; slots
    number a shard's rows from 0 without gaps; grown_shard is null under this law.
    """
    rows = checkpointed(docs.selectExpr("cast(doc_id as long) doc_id", "coalesce(text, '') text").selectExpr(
        "doc_id", "cast(octet_length(text) + 1 as long) size", "crc32(cast(text as binary)) text_crc32", "xxhash64(text) text_hash"
    ))
    total = rows.count()
    blocks = -(-total // BLOCK_ROWS) or 1
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    room = list(quota)

    repeated = checkpointed(rows.groupBy(*GROUP).agg(F.count("*").alias("copies")).where("copies > 1"))
    too_large = repeated.where(f"copies > {max(quota)}").orderBy(*GROUP).collect()  # fewer than shards
    pieces = _place([(k, g["copies"], None) for k, g in enumerate(too_large)], room)

    start = F.expr(f"pmod(xxhash64(doc_id, text_hash), {shards})")
    fitting = repeated.where(f"copies <= {max(quota)}").select(*GROUP)
    # Copies are counted before they meet, so a group brings at most a row for each shard and task.
    votes = checkpointed(rows.groupBy(*GROUP, start.alias("shard")).agg(F.count("*").alias("n")).join(fitting, GROUP))
    for turn in range(rounds):
        votes = checkpointed(propagate(votes, room, turn))
    found = checkpointed(_favourites(votes, rounds))

    small = f"rows <= {total // shards // BUNDLES}"
    alone = found.where(f"not {small}").orderBy(*GROUP).collect()  # fewer than shards * BUNDLES, however many rows there are
    bundle = F.expr(f"cast(target * {BUNDLES} + pmod(xxhash64(text_hash, 'bundle'), {BUNDLES}) as long)").alias("unit")
    bundles = found.where(small).groupBy(bundle).agg(F.sum("rows").alias("rows")).orderBy("unit").collect()  # at most shards * BUNDLES
    large, begin = too_large + alone, len(too_large + alone)
    units = [(len(too_large) + k, g["rows"], g["target"]) for k, g in enumerate(alone)]
    units += [(begin + b["unit"], b["rows"], b["unit"] // BUNDLES) for b in bundles]
    pieces += _place(units, room)
    known = _numbered_groups(large, rows.sparkSession)
    others = rows.join(known, GROUP, "left_anti")
    bundled = others.join(found.where(small).select(*GROUP, (bundle + begin).alias("unit")), GROUP)
    # Equal texts of a bundle are numbered in a row, so a cut bundle cuts one group at most at each seam.
    linked = checkpointed(
        _settle(rows.join(known, GROUP), [p for p in pieces if p[0] < begin], blocks, "doc_id, text_hash")
        .unionByName(_settle(bundled, [p for p in pieces if p[0] >= begin], blocks, "text_hash"))
    )

    spare = _numbered(others.join(repeated, GROUP, "left_anti").withColumn("all", F.lit(0)), ["all"], blocks).drop("all")
    # Spare rows fill the shards' free places one shard after another.
    shard, slot, begin = F.lit(None).cast("int"), F.lit(None).cast("long"), 0
    for s, free in enumerate(room):
        here = (F.col("number") >= begin) & (F.col("number") < begin + free)
        shard, slot = F.when(here, s).otherwise(shard), F.when(here, F.col("number") - begin + quota[s] - free).otherwise(slot)
        begin += free
    filled = spare.select("doc_id", "size", "text_crc32", shard.alias("shard"), slot.alias("slot"))
    kept = _numbered(linked, ["shard"], blocks).select("doc_id", "size", "text_crc32", "shard", F.col("number").alias("slot"))
    return kept.unionByName(filled).selectExpr(
        "doc_id", "size", "text_crc32", "'rows' law", "cast(shard as int) shard", "cast(slot as long) slot", "cast(null as int) grown_shard"
    )
