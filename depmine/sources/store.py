"""Plain Parquet tables with idempotent writes, for jobs that are rerun, resumed or replayed."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from depmine.sources.folders import Folder
from depmine.sources.workspace import materialise

SCHEMA_FILE = "_schema.json"


def hash_partitioning(*keys: Column | str, n_shards: int) -> tuple[str, Column]:
    """Return a partition spec that shards rows by key hash. A table's shard count must not change."""
    return "shard", pmod(xxhash64(*keys), lit(n_shards)).cast("string")


class StoredTable:
    """A directory of Parquet files, optionally partitioned as `<name>=<value>`, readable by any Parquet reader.

    Unlike Spark's overwrite mode, nothing is deleted and a job can read the table while overwriting it. A write is
    staged in `_drafts`, held in `_pending` while its files are moved into place, and archived in `_done` with the
    files it replaced. Readers ignore these directories, so an interrupted write either has no visible effect or is
    completed on the next access. The label is an idempotency key: a write that reuses one is skipped. Concurrent
    writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: tuple[str, Column] | None = None,
    ) -> None:
        """`partition` holds the partition column name and the string expression that computes its value."""
        self.spark = spark
        self.partition = partition
        self._root = Folder(spark, path)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        self._finish_pending()
        return self._root.has(SCHEMA_FILE)

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        self._finish_pending()
        return self._root.has(f"_done/{_escape_label(label)}")

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append rows to the table."""
        self._write(df, "append", label)

    def replace(
        self, df: DataFrame, label: str = "", partitions: Sequence[str] = ()
    ) -> None:
        """Overwrite the table or, if partitioned, only the partitions that are listed or have rows in `df`."""
        self._write(df, "replace", label, partitions)

    def merge(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        label: str = "",
    ) -> None:
        """Overwrite the affected partitions with `merge_fn(existing, updates)`, or create the table from `updates`."""
        if self.exists() and not (label and self.has(label)):
            updates = updates if self.partition is None else materialise(updates)
            updates = merge_fn(self.read(self.partitions_of(updates)), updates)
        self.replace(updates, label)

    def partitions_of(self, df: DataFrame) -> list[str] | None:
        """Return the distinct partition values of `df`, or None if the table is unpartitioned."""
        return self.partition and [
            value for [value] in df.select(self.partition[1]).distinct().collect()
        ]

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. The result is valid until they are next overwritten."""
        if not self.exists():
            raise FileNotFoundError(f"nothing has been written to {self._root.path}")
        schema = StructType.fromJson(json.loads(self._root.read_text(SCHEMA_FILE)))
        subdirs = (
            [""]
            if partitions is None
            else filter(self._root.has, map(self._place, partitions))
        )
        df = self.spark.read.schema(schema).parquet(
            *[f"{self._root.path}/{subdir}" for subdir in subdirs]
        )
        return df.drop(*df.columns[len(schema) :])

    def _place(self, partition: str) -> str:
        return f"{self.partition[0]}={partition}"

    def _write(
        self, df: DataFrame, mode: str, label: str, partitions: Sequence[str] = ()
    ) -> None:
        staging_dir = f"_drafts/{uuid.uuid4().hex}"
        label = label or uuid.uuid4().hex
        if self.has(label):
            return
        writer = df.write
        if self.partition is not None:
            name, value = self.partition
            writer = (
                df.withColumn(name, value)
                .hint("rebalance", name)
                .write.partitionBy(name)
            )
        writer.parquet(f"{self._root.path}/{staging_dir}")
        for partition in partitions:
            self._root.make(f"{staging_dir}/{self._place(partition)}")
        if not self._root.has(SCHEMA_FILE):
            self._root.write_text(f"{staging_dir}/{SCHEMA_FILE}", df.schema.json())
        self._root.move(staging_dir, f"_pending/{mode}.{_escape_label(label)}")
        self._finish_pending()

    def _finish_pending(self) -> None:
        """Commit pending writes. A replace archives the old files, then becomes an append; both steps are retryable."""
        root = self._root
        for name in root.names("_pending"):
            mode, label = name.split(".")
            subdirs = [
                "",
                *[subdir for subdir in root.names(f"_pending/{name}") if "=" in subdir],
            ]
            if mode == "replace":
                self._move_files(subdirs, ".", f"_pending/{name}/_replaced")
                root.move(f"_pending/{name}", f"_pending/append.{label}")
            self._move_files(subdirs, f"_pending/append.{label}", ".")
            if not root.has(SCHEMA_FILE):
                root.move(f"_pending/append.{label}/{SCHEMA_FILE}", SCHEMA_FILE)
            root.move(f"_pending/append.{label}", f"_done/{label}")

    def _move_files(self, subdirs: Sequence[str], source: str, target: str) -> None:
        for subdir in subdirs:
            for name in self._root.names(f"{source}/{subdir}"):
                if name.startswith("part-"):
                    self._root.move(
                        f"{source}/{subdir}/{name}", f"{target}/{subdir}/{name}"
                    )


def _escape_label(label: str) -> str:
    return quote(label, safe="").replace(".", "%2E")
