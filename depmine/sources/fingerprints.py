"""Table fingerprints that identify the input data of stored results."""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import DataFrame

from depmine.functions.columns import quoted


class Fingerprint(NamedTuple):
    """A signature of a table's schema and rows, independent of row order and partitioning."""

    schema: str
    n_rows: int
    hash_sum: int

    @classmethod
    def of(cls, df: DataFrame) -> Fingerprint:
        """Compute the fingerprint of a DataFrame in a single scan."""
        column_hashes = ", ".join(
            f"xxhash64({name}, {name} IS NULL)" for name in map(quoted, df.columns)
        )
        n_rows, hash_sum = df.selectExpr(
            "count(*)", f"sum(cast(xxhash64({column_hashes}) AS decimal(28)))"
        ).first()
        return cls(df.schema.simpleString(), n_rows, int(hash_sum or 0))

    def plus(self, other: Fingerprint) -> Fingerprint:
        """Return the fingerprint of this table with the other table's rows appended."""
        return Fingerprint(
            self.schema, self.n_rows + other.n_rows, self.hash_sum + other.hash_sum
        )

    def digest(self, settings: object) -> str:
        """Return a SHA-256 cache key for results computed from this table with the given settings."""
        return hashlib.sha256(f"{self} {settings}".encode()).hexdigest()
