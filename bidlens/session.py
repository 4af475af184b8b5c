"""Where jobs put checkpoints and outputs when the caller gives no folder.

Both go under the session's checkpoint folder (``spark.checkpoint.dir``),
which on a cluster is shared storage every executor can reach.  Only a local
session without that setting gets a private folder of its own; a cluster
session without it is an error.  Each run folder is fresh, so runs never
overwrite one another.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


class NoCheckpointFolder(RuntimeError):
    pass


def checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder:
        return folder
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="bidlens-"))
    else:
        raise NoCheckpointFolder("set spark.checkpoint.dir to a shared folder before running bidlens jobs")
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, name: str) -> str:
    return os.path.join(checkpoint_folder(spark), "bidlens-runs", f"{name}-{uuid.uuid4().hex[:12]}")


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's checkpoint folder and cut its lineage.

    Used on small per-bidder tables that several later steps read, so an
    executor loss downstream does not replay the windowed passes over the log.
    """
    checkpoint_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written as Parquet in a fresh run folder, for tables that are written once and read several times."""
    path = run_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
