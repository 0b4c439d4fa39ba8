"""Labelled documents for training: a bounded sample, the same on every run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled documents that a model is fitted on.
TRAINING_ROWS = 20_000


def fold(doc_id: Column, parts: int) -> Column:
    """Which of ``parts`` folds a document belongs to, from the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def training_sample(docs: DataFrame, labels: DataFrame, label: str, learned_from: Column,
                    rows: int = TRAINING_ROWS) -> DataFrame:
    """(text, label) of at most ``rows`` labelled documents, in one partition and a fixed order.

    ``learned_from`` selects label rows. Rows without an id or a label are left
    out. The labels kept are those whose ids hash lowest, so they are a fair
    sample, and few enough to be sent to every task that reads documents.
    """
    chosen = (labels.where(learned_from & F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label"),
                      F.xxhash64("doc_id").alias("_order"))
              .orderBy("_order", "_id", "label").limit(rows))
    return (docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
            .repartition(1).sortWithinPartitions("_order", "doc_id", "label", "text").select("text", "label"))
