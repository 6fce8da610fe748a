"""Exact deduplication with an index that supports incremental inserts and deletes.

Distinct texts are stored in buckets, each with a cuckoo filter of its current digests. A text that
misses the filter is new; a hit is verified against the stored content. A filter that overflows is
rebuilt at twice the size from the stored digests.

Duplicates are pre-aggregated map-side to limit skew, so even a text that makes up a third of the corpus
is shuffled only once per Arrow batch. A bucket streams its changes and holds only distinct content.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from enum import IntEnum
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from smeltery.llm.batches import map_slices, text_or_empty
from smeltery.llm.cuckoo import CuckooFilter
from smeltery.llm.frames import document_key, filter_documents_by_key
from smeltery.operators.joins import lookup
from smeltery.runtime import materialize, ship_library, shuffle_partitions

BUCKET_BYTES = 16 << 20
_BUCKETS_PER_PARTITION = 4
# Approximate memory overhead of an entry in a task, excluding its content.
_ENTRY_BYTES = 512
_ROWS = pa.schema(
    {
        "bucket": pa.int64(),
        "kind": pa.int32(),
        "filter": pa.binary(),
        "entry": pa.int64(),
        "digest": pa.int64(),
        "content": pa.binary(),
        "sha256": pa.binary(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
    }
)


class _RowKind(IntEnum):
    """Row types, in the order a bucket must process them."""

    FILTER = 0
    ENTRY = 1
    INSERTION = 2
    DELETION = 3


def exact_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    store_texts: bool = True,
) -> DataFrame:
    """Return each row's id, ``keep_id``, ``group_size``, ``kept`` and ``sha256`` (of the normalised text).

    Texts are duplicates if they are identical after ASCII lowercasing; null is treated as empty. Each
    group keeps the largest integer id, or a null id only if it has no other. Repeated rows are all
    returned and counted, and have the same ``kept`` value. Empty input gives empty output.

    Args:
        docs: The input documents.
        id_column: Name of the id column.
        text_column: Name of the text column.
        store_texts: See :class:`TextIndex`.
    """
    return _assign_duplicate_groups(docs, id_column, text_column, store_texts).select(
        F.col("key.id").alias(id_column), "keep_id", "group_size", "kept", "sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    store_texts: bool = True,
) -> DataFrame:
    """Keep exactly one row per duplicate group, as defined by :func:`exact_duplicate_groups`."""
    keys_to_keep = (
        _assign_duplicate_groups(docs, id_column, text_column, store_texts)
        .where("kept")
        .groupBy("sha256")
        .agg(F.min("key"))
    )
    return filter_documents_by_key(
        docs, keys_to_keep.drop("sha256"), id_column, text_column
    )


@dataclass(frozen=True)
class TextIndex:
    """An immutable index of the distinct texts in a corpus. Inserts and deletes return a new index.

    To persist an index between runs, write ``rows`` as a table and pass it back with the same settings.

    Attributes:
        rows: Each bucket's filter and entries.
        n_buckets: Number of buckets. Choose it so that each holds about ``BUCKET_BYTES`` of content.
        store_texts: Whether to store the normalised text as the content. Otherwise its SHA-256 is used,
            and no text is shuffled or stored.
    """

    rows: DataFrame
    n_buckets: int
    store_texts: bool = True

    @classmethod
    def empty(
        cls, spark: SparkSession, n_buckets: int, store_texts: bool = True
    ) -> TextIndex:
        """Create an empty index."""
        return cls(
            spark.createDataFrame([], from_arrow_schema(_ROWS)).limit(0),
            n_buckets,
            store_texts,
        )

    def insert(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> TextIndex:
        """Add each document to the duplicate group for its text, creating the group if needed."""
        return self._changed(
            docs.select(F.col(id_column).cast("bigint"), text_or_empty(text_column)),
            _RowKind.INSERTION,
        )

    def delete(self, docs: DataFrame, text_column: str = "text") -> TextIndex:
        """Delete each text's entire group, so it counts as new if reinserted. Unknown texts are ignored."""
        return self._changed(
            docs.select(F.lit(None).cast("bigint"), text_or_empty(text_column)),
            _RowKind.DELETION,
        )

    def groups(self) -> DataFrame:
        """Return ``sha256``, ``keep_id`` and ``group_size`` for every text in the index."""
        return self.rows.where(F.col("kind") == _RowKind.ENTRY.value).select(
            "sha256", "keep_id", "group_size"
        )

    def _changed(self, texts: DataFrame, kind: _RowKind) -> TextIndex:
        ship_library(texts.sparkSession)
        partial_counts = texts.toDF("id", "text").mapInArrow(
            _count_duplicates,
            "text binary, sha256 binary, keep_id bigint, group_size bigint",
        )
        changes = (
            partial_counts.withColumn(
                "content", F.col("text" if self.store_texts else "sha256")
            )
            .withColumns({"kind": F.lit(kind.value), "digest": F.xxhash64("content")})
            .withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(self.n_buckets)))
            .drop("text")
        )
        combined_df = self.rows.unionByName(changes, allowMissingColumns=True)
        partitioned_df = combined_df.repartitionById(
            shuffle_partitions(texts.sparkSession), F.col("bucket").cast("int")
        )
        sorted_df = partitioned_df.sortWithinPartitions("bucket", "kind")
        return replace(
            self, rows=sorted_df.mapInArrow(_update_buckets, from_arrow_schema(_ROWS))
        )


class _Bucket:
    """One bucket's filter and entries, held in memory while a task applies changes."""

    def __init__(self, number: int) -> None:
        self._number = number
        self._filter = CuckooFilter()
        self._entries: dict[int, dict] = {}
        self._next_entry = 0

    def take(self, row: dict) -> None:
        if row["kind"] == _RowKind.FILTER:
            self._filter = CuckooFilter.from_bytes(row["filter"])
        elif row["kind"] == _RowKind.ENTRY:
            self._entries[row["entry"]] = row
        elif row["kind"] == _RowKind.INSERTION:
            self._insert(row)
        elif existing := self._find(row):
            self._filter.delete(existing["digest"], existing["entry"])
            del self._entries[existing["entry"]]

    def rows(self) -> pa.RecordBatch:
        filter_row = {
            "bucket": self._number,
            "kind": _RowKind.FILTER,
            "filter": self._filter.to_bytes(),
        }
        return pa.RecordBatch.from_pylist([filter_row, *self._entries.values()], _ROWS)

    def _find(self, row: dict) -> dict | None:
        candidates = (
            self._entries[entry_id] for entry_id in self._filter.hits(row["digest"])
        )
        return next(
            (entry for entry in candidates if entry["content"] == row["content"]), None
        )

    def _insert(self, row: dict) -> None:
        if existing := self._find(row):
            existing["group_size"] += row["group_size"]
            existing["keep_id"] = max(
                {existing["keep_id"], row["keep_id"]} - {None}, default=None
            )
            return
        while self._next_entry in self._entries:
            self._next_entry += 1
        self._entries[self._next_entry] = row | {
            "kind": _RowKind.ENTRY,
            "entry": self._next_entry,
        }
        if not self._filter.insert(row["digest"], self._next_entry):
            digests = {
                entry_id: entry["digest"] for entry_id, entry in self._entries.items()
            }
            self._filter = CuckooFilter.holding(digests, 2 * self._filter.n_nests)


def _update_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for bucket_id, rows in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("bucket")
    ):
        bucket = _Bucket(bucket_id)
        for row in rows:
            bucket.take(row)
        yield bucket.rows()


def _count_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        table = pa.table({"id": batch["id"], "text": _normalise_texts(batch["text"])})
        groups = table.group_by("text", use_threads=False).aggregate(
            [("id", "max"), ([], "count_all")]
        )
        for chunk in groups.to_batches():
            columns = [
                chunk["text"],
                _sha256(chunk["text"]),
                chunk["id_max"],
                chunk["count_all"],
            ]
            yield pa.record_batch(
                columns, names=["text", "sha256", "keep_id", "group_size"]
            )


def _normalise_texts(texts: pa.Array) -> pa.Array:
    return pc.ascii_lower(texts).cast(pa.binary())


def _sha256(contents: pa.Array) -> pa.Array:
    return pa.array(
        [hashlib.sha256(content.as_buffer()).digest() for content in contents],
        pa.binary(),
    )


def _assign_duplicate_groups(
    docs: DataFrame, id_column: str, text_column: str, store_texts: bool
) -> DataFrame:
    """Return each row's ``key`` and ``sha256``, joined to its duplicate group from the index."""

    def hash_slices(slices: Iterator[pa.Array]) -> Iterator[dict]:
        return ({"sha256": _sha256(_normalise_texts(texts))} for texts in slices)

    spark = docs.sparkSession
    texts = docs.select(
        document_key(id_column, text_column).alias("key"),
        text_or_empty(text_column).alias("text"),
    )
    entry_size = (F.octet_length("text") if store_texts else F.lit(0)).cast(
        "bigint"
    ) + _ENTRY_BYTES
    hashed_df = map_slices(texts, F.col("text"), "sha256 binary", hash_slices)
    doc_hashes = materialize(
        hashed_df.select("key", "sha256", entry_size.alias("size"))
    )
    min_buckets = math.ceil(
        (doc_hashes.agg(F.sum("size")).first()[0] or 0) / BUCKET_BYTES
    )
    index = TextIndex.empty(
        spark,
        max(min_buckets, _BUCKETS_PER_PARTITION * shuffle_partitions(spark)),
        store_texts,
    )
    groups = index.insert(docs, id_column, text_column).groups()
    return lookup(doc_hashes, groups, ["sha256"]).withColumn(
        "kept", F.col("key.id").eqNullSafe(F.col("keep_id"))
    )
