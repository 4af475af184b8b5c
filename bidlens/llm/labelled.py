"""Quality labels joined to document counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_counts(stats: DataFrame, labels: DataFrame) -> DataFrame:
    """Count rows of the documents with one agreed 0/1 label, as column ``quality``.

    A document without a label, with a null label or with conflicting labels is left out.
    """
    agreed = (
        labels.where("quality in (0, 1) and doc_id is not null")
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.min("quality").cast("int").alias("quality"), F.max("quality").alias("highest"))
        .where("quality = highest")
        .drop("highest")
    )
    return stats.join(agreed, "doc_id")
