"""Stage intermediate tables in shared cluster storage, to survive executor loss and release disk space early."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from depmine.session import setting
from depmine.sources.tables import write_table
from depmine.sources.workspace import materialise, scratch_folder

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Make Spark delete each action's shuffle files when it finishes, instead of waiting for garbage collection."""
    return setting(spark, SHUFFLE_CLEANUP_KEY, "true")


class ScratchSpace(NamedTuple):
    """Temporary storage for the intermediate tables of one run."""

    spark: SparkSession
    folder: str

    def stage(self, df: DataFrame) -> DataFrame:
        """Write `df` as Parquet and return the staged table for later steps of the run."""
        with eager_shuffle_cleanup(self.spark):
            return write_table(df, f"{self.folder}/{uuid.uuid4().hex}")

    def keep(self, df: DataFrame) -> DataFrame:
        """Return a reliable checkpoint of `df` that remains readable after the run."""
        with eager_shuffle_cleanup(self.spark):
            return materialise(df.select("*"))


@contextmanager
def open_scratch(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Create a scratch directory that is deleted, along with its staged tables, when the `with` block exits."""
    with scratch_folder(spark) as scratch_dir:
        yield ScratchSpace(spark, scratch_dir)
