"""Checkpoints and scratch directories on shared storage, so intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# The optimizer's default size estimate for a table without statistics.
UNKNOWN_BYTES = 2**63 - 1


def shared_folder(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="depmine-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def output_folder(spark: SparkSession, path: str | None, prefix: str) -> str:
    """Return `path` if given, otherwise a unique path under the shared checkpoint directory."""
    return (
        path.rstrip("/")
        if path
        else f"{shared_folder(spark)}/depmine/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique scratch path under the shared checkpoint directory and delete it on exit."""
    scratch_dir = output_folder(spark, None, "scratch")
    try:
        yield scratch_dir
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df` in bytes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def materialise(df: DataFrame) -> DataFrame:
    """Compute `df` once and truncate its lineage with a reliable checkpoint."""
    shared_folder(df.sparkSession)
    checkpointed = df.checkpoint()
    if estimated_bytes(checkpointed) <= UNKNOWN_BYTES:
        return checkpointed
    # A checkpoint inherits its plan's size estimate, and joins multiply estimates. In a loop, the number of digits
    # would double each iteration until planning stalls. Rebuilding the DataFrame from its RDD discards the estimate.
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(
            checkpointed._jdf.rdd(), checkpointed._jdf.schema()
        ),
        spark,
    )
