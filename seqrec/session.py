"""Shared folders and lineage cuts.

Jobs cut long lineages with ``DataFrame.checkpoint()`` so that a lost executor
recomputes from durable files rather than from the raw dump, and so that
orderings fixed by one evaluation (range partitions, row positions) stay fixed.
The folder comes from the session's ``spark.checkpoint.dir``; it must be
shared storage on a cluster. Only a local-mode session without that setting
gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, registering it with the context."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "seqrec needs spark.checkpoint.dir set to a folder on shared storage"
            )
        configured = tempfile.mkdtemp(prefix="seqrec-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the checkpoint root for a job's outputs."""
    root = checkpoint_root(spark)
    if "://" in root and not root.startswith("file:"):
        return f"{root.rstrip('/')}/seqrec-out/{name}-{uuid.uuid4().hex}"
    local = root[len("file:"):] if root.startswith("file:") else root
    path = os.path.join(local, "seqrec-out", f"{name}-{uuid.uuid4().hex}")
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and return a DataFrame over it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def freeing_shuffles(spark: SparkSession, seconds: float = 15) -> Iterator[None]:
    """While a long iterative job runs, let Spark delete the shuffle files that no later step can read.

    Spark deletes them once the driver has collected the objects that stand for them, and a
    driver with memory to spare may not do so before the disks are full.
    """
    done = threading.Event()

    def collect() -> None:
        while not done.wait(seconds):
            spark.sparkContext._jvm.System.gc()

    thread = threading.Thread(target=collect, daemon=True)
    thread.start()
    try:
        yield
    finally:
        done.set()
        thread.join()
