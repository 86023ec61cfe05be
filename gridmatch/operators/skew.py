"""Hot key detection and salting to mitigate data skew."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count

from gridmatch.operators.frames import quote_identifiers
from gridmatch.session import (
    materialize_with_metrics,
    materialize_if_shuffled,
    get_shuffle_partitions,
)

_SAMPLE_FRACTION = 0.01
# Keys with fewer occurrences than this are not worth salting, regardless of their share of rows.
_MIN_SAMPLE_COUNT = 4


def _key_hash_sql(keys: Sequence[str]) -> str:
    """Return SQL that hashes the key columns. Null is a valid key, and often the hottest."""
    return f"xxhash64({', '.join(quote_identifiers(keys))}) AS _key"


@dataclass(frozen=True)
class HotKeys:
    """Keys with more rows than half an average partition, and the salt bucket count of each.

    There are at most twice as many hot keys as shuffle partitions, so they are safe to broadcast.
    """

    keys: Sequence[str]
    ways: DataFrame

    @classmethod
    def from_counts(
        cls, counts: DataFrame, keys: Sequence[str], total_count: int, max_count: int
    ) -> HotKeys | None:
        """Detect hot keys from a ``_count`` per key. Return None if there are none."""
        threshold = max(
            total_count / (2 * get_shuffle_partitions(counts.sparkSession)),
            _MIN_SAMPLE_COUNT,
        )
        if max_count <= threshold:
            return None
        hot_counts = counts.where(col("_count") > threshold)
        num_salts_expr = f"int(ceil(_count / {threshold}D)) AS _ways"
        return cls(keys, hot_counts.selectExpr(_key_hash_sql(keys), num_salts_expr))

    @classmethod
    def sampled(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
        """Estimate hot keys from a sample. Sampling affects only partitioning, never results."""
        sample = df.sample(_SAMPLE_FRACTION, seed=0)
        counts, total_count, max_count = materialize_with_metrics(
            sample.groupBy(*keys).agg(count("*").alias("_count")),
            "sum(_count)",
            "max(_count)",
        )
        return cls.from_counts(counts, keys, total_count, max_count)

    def separate(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into the rows with a hot key and all other rows."""
        hot_rows, other_rows = (
            self._joined(df, how).drop("_key") for how in ("semi", "anti")
        )
        return hot_rows, other_rows

    def scatter(self, df: DataFrame) -> DataFrame:
        """Assign each row one of its key's ``_salt`` values.

        The salt must be deterministic, so that a retried task routes each row the same way as the
        failed attempt. The first column distinguishes rows; the partition ID spreads duplicates.
        """
        row_hash = f"hash({quote_identifiers(df.columns)[0]}, spark_partition_id())"
        return self._salted(df, f"pmod({row_hash}, coalesce(_ways, 1))")

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per ``_salt`` value of its key."""
        return self._salted(df, "explode(sequence(0, coalesce(_ways, 1) - 1))")

    def _salted(self, df: DataFrame, salt_expr: str) -> DataFrame:
        return self._joined(df, "left").selectExpr(
            "* EXCEPT (_key, _ways)", f"{salt_expr} AS _salt"
        )

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        return df.selectExpr("*", _key_hash_sql(self.keys)).join(
            broadcast(self.ways), "_key", how
        )


def repartition_with_salting(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition evenly by ``keys``, salting only hot keys across multiple partitions."""
    df = materialize_if_shuffled(df)
    num_partitions = get_shuffle_partitions(df.sparkSession)
    hot_keys = HotKeys.sampled(df, keys)
    if hot_keys is None:
        return df.repartition(num_partitions, *keys)
    return (
        hot_keys.scatter(df).repartition(num_partitions, *keys, "_salt").drop("_salt")
    )
