"""A merge-on-read table that supports upserts and deletes by key."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from smeltery.operators.joins import keep_matched, anti_join
from smeltery.sinks.ledger import ProgressFile
from smeltery.sinks.partitioned import PartitionedTable, rebalance_for_write
from smeltery.tables import ColumnTypes

# Ranges of consecutive ids share a bucket, so a day of new orders affects only a few buckets. Non-integer
# keys are hashed. Changing the range size invalidates the bucket assignment of existing rows.
BUCKETS = 256
IDS_PER_RUN = 1 << 20

# Compaction thresholds: the number of deltas, and changed rows as a fraction of the affected buckets' rows.
MAX_DELTAS = 32
MAX_DELTA_SHARE = 0.25

# Up to this many buckets, writing a file from every task is cheaper than an extra shuffle.
_FEW_BUCKETS = 8

Combine = Callable[[DataFrame, DataFrame], DataFrame]
"""A function that merges existing rows with changes and returns the result. It must handle each key independently."""


class _Manifest(NamedTuple):
    """Metadata listing the directories in the current table snapshot.

    Attributes:
        n_buckets: The bucket count that the table was created with.
        buckets: The active directory of each bucket.
        n_rows: The approximate row count of each bucket's directory.
        n_deltas: The number of active deltas, which are numbered from 0.
        n_changes: The number of change records merged into those deltas, per bucket.
    """

    n_buckets: int
    buckets: dict[str, str]
    n_rows: dict[str, int]
    n_deltas: int
    n_changes: dict[str, int]


class KeyedTable:
    """A table bucketed by key, overlaid with deltas that hold the rows of recently changed keys.

    A small merge writes only a delta, so its cost scales with the size of the change. Deltas are periodically
    compacted into the affected buckets, each of which alternates between two directories. A merge is
    committed atomically by a single progress file update, so a failed merge leaves the table unchanged.

    Attributes:
        files: The underlying partitioned table, including inactive directories.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        types: ColumnTypes,
        key: str,
        n_buckets: int = BUCKETS,
    ) -> None:
        self.key = key
        self.files = PartitionedTable(
            spark, path, {**types, "is_row": "boolean", "folder": "string"}, ("folder",)
        )
        self._types = types
        self._empty = _Manifest(n_buckets, {}, {}, 0, {})
        self._progress = ProgressFile(self.files.location)

    def read(self) -> DataFrame:
        """Read the current snapshot. The DataFrame is valid only until the next merge completes."""
        manifest = self._layout()
        return self._current(manifest, manifest.buckets)

    def clear(self) -> None:
        """Truncate the table by resetting its manifest."""
        self._progress.update(self._empty._asdict())

    def merge(self, changes_df: DataFrame, combine: Combine) -> None:
        """Replace the rows for the keys in ``changes_df`` with ``combine(existing rows, changes_df)``."""
        manifest, changes_df = self._layout(), changes_df.filter(
            F.col(self.key).isNotNull()
        )
        changes_per_bucket = Counter(
            dict(changes_df.groupBy(self._bucket(manifest)).count().collect())
        )
        if not changes_per_bucket:
            return
        manifest = manifest._replace(
            n_changes=dict(changes_per_bucket + Counter(manifest.n_changes))
        )
        n_rows = sum(manifest.n_rows.get(bucket, 0) for bucket in manifest.n_changes)
        if (
            manifest.n_deltas < MAX_DELTAS
            and sum(manifest.n_changes.values()) <= MAX_DELTA_SHARE * n_rows
        ):
            manifest = self._add_delta(
                manifest, changes_per_bucket, changes_df, combine
            )
        else:
            manifest = self._fold(manifest, changes_df, combine)
        self._progress.update(manifest._asdict())

    def _add_delta(
        self,
        manifest: _Manifest,
        buckets: Collection[str],
        changes_df: DataFrame,
        combine: Combine,
    ) -> _Manifest:
        """Write a delta of merged rows plus a tombstone per changed key, so keys left without rows are deleted."""
        merged_df = combine(
            keep_matched(self._current(manifest, buckets), changes_df, [self.key]),
            changes_df,
        )
        keys_df = changes_df.select(self.key).distinct()
        delta_df = merged_df.withColumn("is_row", F.lit(True)).unionByName(
            keys_df, allowMissingColumns=True
        )
        folder = _delta_folder(manifest.n_deltas)
        self.files.replace(delta_df.withColumn("folder", F.lit(folder)), [folder])
        return manifest._replace(n_deltas=manifest.n_deltas + 1)

    def _fold(
        self, manifest: _Manifest, changes_df: DataFrame, combine: Combine
    ) -> _Manifest:
        changed_buckets = sorted(manifest.n_changes)
        bucket = self._bucket(manifest)
        observation = Observation()
        buckets_in_slot_a = [
            name for name in changed_buckets if manifest.buckets.get(name) == f"{name}a"
        ]
        target_dirs = {
            name: name + ("b" if name in buckets_in_slot_a else "a")
            for name in changed_buckets
        }
        metadata_columns = {
            "is_row": F.lit(True),
            "folder": F.concat(
                bucket, F.when(bucket.isin(buckets_in_slot_a), "b").otherwise("a")
            ),
        }
        merged_df = combine(
            self._current(manifest, changed_buckets), changes_df
        ).withColumns(metadata_columns)
        merged_df = (
            rebalance_for_write(merged_df, "folder")
            if len(changed_buckets) > _FEW_BUCKETS
            else merged_df
        )
        self.files.replace(
            merged_df.observe(observation, F.count("*").alias("n_rows")),
            target_dirs.values(),
        )
        n_rows = manifest.n_rows | dict.fromkeys(
            changed_buckets, observation.get["n_rows"] // len(changed_buckets)
        )
        return _Manifest(
            manifest.n_buckets, manifest.buckets | target_dirs, n_rows, 0, {}
        )

    def _current(self, manifest: _Manifest, buckets: Collection[str]) -> DataFrame:
        """Return the rows of ``buckets`` that no delta overrides, plus the latest rows of every key in the deltas."""
        df = self.files.read(
            [manifest.buckets[name] for name in buckets if name in manifest.buckets]
        )
        if manifest.n_deltas:
            deltas_df = self.files.read(
                list(map(_delta_folder, range(manifest.n_deltas)))
            )
            recency_rank = F.rank().over(
                Window.partitionBy(self.key).orderBy(F.desc("folder"))
            )
            latest_df = (
                deltas_df.withColumn("place", recency_rank)
                .filter("place = 1 AND is_row")
                .drop("place")
            )
            df = anti_join(df, deltas_df, [self.key]).unionByName(latest_df)
        return df.select(*self._types)

    def _layout(self) -> _Manifest:
        return self._empty._replace(**self._progress.load())

    def _bucket(self, manifest: _Manifest) -> Column:
        is_integer = self._types[self.key] in ("int", "bigint")
        bucket_key_sql = (
            f"{self.key} DIV {IDS_PER_RUN}" if is_integer else f"xxhash64({self.key})"
        )
        return F.expr(f"CAST(pmod({bucket_key_sql}, {manifest.n_buckets}) AS STRING)")


def _delta_folder(number: int) -> str:
    return f"delta{number:03d}"
