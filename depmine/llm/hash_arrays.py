"""Lookup tables stored as arrays sorted by a 64-bit hash, which workers memory-map and binary search.

Each table is range-partitioned by key into uncompressed Arrow files. Memory-mapped files use no worker heap:
the operating system pages them in on demand, and all workers on a machine share the pages.
"""

from __future__ import annotations

import os
import uuid
from itertools import pairwise
from typing import NamedTuple
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftrightunsigned

FILE_ROWS = 1 << 20


class HashArrays(NamedTuple):
    """Location and layout of a stored table. The leading `bits` bits of a key determine its file number."""

    folder: str
    name: str
    bits: int
    columns: tuple[str, ...]

    def file_name(self, number: int) -> str:
        """Return the name of a partition file, relative to the folder."""
        return f"{self.name}-{number:06}.arrow"


def write_hash_arrays(df: DataFrame, n_rows: int, folder: str, name: str) -> HashArrays:
    """Write about `n_rows` numeric rows with a unique, uniformly distributed bigint `key`, one file per task."""
    bits = max(1, (n_rows // FILE_ROWS).bit_length())
    metadata = HashArrays(
        folder, name, bits, tuple(column for column in df.columns if column != "key")
    )

    def write_partition(partition: pa.Table) -> pa.Table:
        file_number = partition["file"][0].as_py()
        partition = partition.drop_columns("file").drop_null()
        sorted_rows = partition.take(
            np.argsort(partition["key"].to_numpy())
        ).combine_chunks()
        _write_file_atomically(sorted_rows, folder, metadata.file_name(file_number))
        return pa.table({"n_rows": [len(sorted_rows)]})

    # Add a null placeholder row per file so that empty key ranges also get a file.
    placeholders = df.sparkSession.range(1 << bits).selectExpr("int(id) AS file")
    bucketed = df.withColumn("file", shiftrightunsigned("key", 64 - bits).cast("int"))
    partitioned = bucketed.unionByName(
        placeholders, allowMissingColumns=True
    ).repartitionById(1 << bits, "file")
    partitioned.groupBy("file").applyInArrow(write_partition, "n_rows long").agg(
        F.sum("n_rows")
    ).collect()
    return metadata


def distribute_files(spark: SparkSession, folder: str) -> None:
    """Make a folder available for workers to memory-map. Spark copies it to each machine unless it is mounted."""
    if not _is_mounted(folder):
        spark.sparkContext.addFile(folder, recursive=True)


class MappedArrays:
    """Worker-side reader for a stored table. Files are memory-mapped lazily on first access."""

    def __init__(self, metadata: HashArrays) -> None:
        self._stored = metadata
        self._files: dict[int, dict[str, np.ndarray]] = {}

    def find(self, keys: np.ndarray) -> dict[str, np.ndarray]:
        """Look up unsigned keys and return each column's values as doubles, with 0 for missing keys."""
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        results = {name: np.zeros(len(unique_keys)) for name in self._stored.columns}
        file_numbers = (unique_keys >> (64 - self._stored.bits)).view(np.int64)
        for start, stop in pairwise(
            np.flatnonzero(np.diff(file_numbers, prepend=-1, append=-1))
        ):
            arrays = self._mapped(int(file_numbers[start]))
            lookup_keys = unique_keys[start:stop].view(np.int64)
            if len(arrays["key"]):
                indices = np.minimum(
                    np.searchsorted(arrays["key"], lookup_keys), len(arrays["key"]) - 1
                )
                is_match = arrays["key"][indices] == lookup_keys
                for name, values in results.items():
                    values[start:stop] = arrays[name][indices] * is_match
        return {name: values[inverse] for name, values in results.items()}

    def _mapped(self, number: int) -> dict[str, np.ndarray]:
        if number not in self._files:
            folder = self._stored.folder
            local_dir = (
                urlparse(folder).path
                if _is_mounted(folder)
                else SparkFiles.get(os.path.basename(folder))
            )
            with pa.memory_map(
                os.path.join(local_dir, self._stored.file_name(number))
            ) as source:
                table = pa.ipc.open_file(source).read_all()
            self._files[number] = {
                name: table[name].to_numpy() for name in table.column_names
            }
        return self._files[number]


def _is_mounted(folder: str) -> bool:
    return urlparse(folder).scheme in ("", "file")


def _write_file_atomically(table: pa.Table, folder: str, name: str) -> None:
    """Write to a temporary file and rename it, so failed or duplicate task attempts cannot publish a partial file."""
    if _is_mounted(folder):
        filesystem = pyarrow.fs.LocalFileSystem()
        path = urlparse(folder).path
    else:
        filesystem, path = pyarrow.fs.FileSystem.from_uri(
            folder.replace("s3a://", "s3://", 1)
        )
    filesystem.create_dir(path)
    temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, table.schema
    ) as writer:
        writer.write_table(table)
    filesystem.move(temp_path, f"{path}/{name}")
