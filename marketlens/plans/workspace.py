"""Where jobs keep their outputs, state and checkpoints.

The location is the cluster's shared checkpoint folder as configured in
``spark.checkpoint.dir``. It is the same for every application that uses the
setting, so a restarted job finds its stream progress and replaces its earlier
outputs. Only a local session without the setting, as in tests, gets a scratch
folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# For each open block of temporary_tables, the folders written in it.
_written: list[list[str]] = []


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder configured for the session.

    Raises ValueError if a session on a cluster has none: each executor would
    write to its own disk and later reads would miss most rows.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="marketlens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def job_dir(spark: SparkSession, input_root: str, name: str) -> str:
    """A folder for one job over one input root, the same in every application."""
    tag = hashlib.sha1(input_root.encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/marketlens/{tag}/{name}"


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Removes the intermediates that :func:`materialize` writes inside the block when it ends.

    Results must be written, or collected, within the block. Only folders made
    in this block are removed, also if it fails.
    """
    _written.append([])
    try:
        yield
    finally:
        for folder in _written.pop():
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def materialize(
    df: DataFrame, spark: SparkSession, input_root: str, name: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Write ``df`` as Parquet under the job folder and return it read back.

    Used where one intermediate feeds several branches of a plan (for
    example the per-product features behind standardization, centres and
    assignment): it is computed once, survives the loss of executors, and the
    lineage of later stages starts at the written table. Each call writes a
    new folder, so a result still being read is never overwritten by a
    later call. Inside :func:`temporary_tables` the folder is removed at the end.
    """
    path = job_dir(spark, input_root, f"tables/{name}-{uuid.uuid4().hex[:16]}")
    if _written:
        _written[-1].append(path)
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.parquet(path)
