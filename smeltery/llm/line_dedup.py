"""Cross-document line deduplication, which removes boilerplate such as menus, footers and licences.

The distinct hashes of repeated lines are partitioned into shards. In each shard, a minimal perfect hash
function indexes three arrays: a fingerprint that rejects unindexed lines, the document count, and the id of
the document that keeps the line. Documents probe those arrays, so line text is never used as a join key.

If the measured index size is within the broadcast threshold, documents are rewritten map-side.
A larger index stays distributed, and the probes are shuffled to its shards.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator, Mapping
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from smeltery.llm.batches import (
    sizes_to_offsets,
    segment_sums,
    iter_slices,
    text_or_empty,
)
from smeltery.llm.frames import document_key, private_name
from smeltery.llm.perfect_hash import PerfectHash
from smeltery.operators.joins import lookup
from smeltery.runtime import materialize, ship_library

WHITE_SPACE = " \t\n\v\f\r"
_NO_ID = -(2**63)
_RESULT_SCHEMA = "struct<kept: string, n_lines: bigint, n_dropped: bigint>"


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 3,
    min_length: int = 20,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate lines across documents, and add ``n_lines`` (the original count) and ``n_dropped``.

    Text is split on line feeds. Lines are normalised by trimming ASCII whitespace and lowercasing A-Z.
    A line whose normalised form has at least ``min_length`` code points and occurs in at least
    ``min_documents`` documents is removed from all of them except the one with the largest id.

    Null or empty text counts as one empty line and is left unchanged. Rows that share an integer id
    count as one document, and all of them are returned. Rows with a null id count as one document
    with the smallest id. Empty input gives empty output.
    """
    return LineIndex.build(docs, min_length, id_column, text).drop_lines(
        docs, min_documents, id_column, text
    )


@dataclass(frozen=True)
class LineIndex:
    """Sharded index of the lines that occur in two or more documents. Unindexed lines occur in at most one.

    Attributes:
        shards: One row per non-empty shard, with columns ``shard``, ``n_bytes`` and ``arrays``.
        n_shards: Number of shards the hashes are partitioned into.
        min_length: Minimum length of an indexed line after normalisation, in code points.
    """

    shards: DataFrame
    n_shards: int
    min_length: int

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        min_length: int = 20,
        id_column: str = "doc_id",
        text: str = "text",
        shard_lines: int = 1 << 16,
    ) -> LineIndex:
        """Count the documents per line and index repeated lines in shards of up to roughly ``shard_lines`` lines."""
        spark = docs.sparkSession
        doc_lines = (
            _hashed_lines(docs, min_length, id_column, text)
            .select("route", "fingerprint", "id")
            .distinct()
        )
        doc_counts = doc_lines.groupBy("route", "fingerprint").agg(
            F.count("*").alias("count"), F.max("id").alias("keeper")
        )
        repeated_lines = materialize(doc_counts.filter("count > 1"))
        n_shards = max(math.ceil(repeated_lines.count() / shard_lines), 1)
        by_shard = repeated_lines.withColumn(
            "shard", F.pmod("route", F.lit(n_shards))
        ).groupBy("shard")
        shards = by_shard.applyInArrow(
            _build_shard, "shard bigint, n_bytes bigint, arrays binary"
        )
        ship_library(spark)
        return cls(materialize(shards), n_shards, min_length)

    def drop_lines(
        self,
        docs: DataFrame,
        min_documents: int = 3,
        id_column: str = "doc_id",
        text: str = "text",
        broadcast_bytes: int = 128 << 20,
        task_probes: int = 1 << 21,
    ) -> DataFrame:
        """Remove repeated lines using this index. See :func:`drop_repeated_lines` for the rules.

        Args:
            docs: Documents to deduplicate. They need not be the ones the index was built from.
            min_documents: Minimum number of documents a line must occur in to be dropped.
            id_column: Name of the integer id column.
            text: Name of the text column to rewrite.
            broadcast_bytes: Maximum index size to broadcast. Affects the query plan, not the result.
            task_probes: Approximate maximum number of probes a task handles at a time if the index is not broadcast.
        """
        result_column = private_name("result")
        if (self.shards.agg(F.sum("n_bytes")).first()[0] or 0) <= broadcast_bytes:
            probed_docs = docs.withColumn(
                result_column, self._probe_in_place(min_documents, id_column, text)
            )
        else:
            lines_to_drop = self._probe_at_shards(
                docs, min_documents, id_column, text, task_probes
            )
            probed_docs = _rewritten(
                docs, lines_to_drop, id_column, text, result_column
            )
        deduped_text, n_lines, n_dropped = (
            F.col(result_column)[field] for field in ("kept", "n_lines", "n_dropped")
        )
        columns = {
            text: F.when(n_dropped > 0, deduped_text).otherwise(F.col(text)),
            "n_lines": n_lines,
            "n_dropped": n_dropped,
        }
        return probed_docs.withColumns(columns).drop(result_column)

    def _probe_in_place(self, min_documents: int, id_column: str, text: str) -> Column:
        shard_rows = self.shards.select("shard", "arrays").collect()
        shards = self.shards.sparkSession.sparkContext.broadcast(
            {shard_id: _Shard.from_bytes(data) for shard_id, data in shard_rows}
        )
        n_shards = self.n_shards
        min_length = self.min_length

        def deduplicate_batches(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for ids, texts in batches:
                for row_slice in iter_slices(texts):
                    lines = _Lines(texts[row_slice], min_length)
                    doc_ids = ids[row_slice].to_numpy()[lines.rows]
                    yield lines.without(
                        _find_lines_to_drop(
                            shards.value, n_shards, lines, doc_ids, min_documents
                        )
                    )

        return F.arrow_udf(deduplicate_batches, _RESULT_SCHEMA)(
            _integer_id(id_column), text_or_empty(text)
        )

    def _probe_at_shards(
        self,
        docs: DataFrame,
        min_documents: int,
        id_column: str,
        text: str,
        task_probes: int,
    ) -> DataFrame:
        """Return the document ``key`` and line ``number`` of each line to drop.

        Probes are salted and each shard is replicated once per ``task_probes`` probes to avoid skew from common lines.
        """

        def probe_shard(shard_table: pa.Table, probes: pa.Table) -> pa.Table:
            if not shard_table.num_rows or not probes.num_rows:
                return probes.select(["key", "number"]).slice(0, 0)
            shard = _Shard.from_bytes(shard_table["arrays"][0].as_py())
            drop_mask = shard.is_surplus(
                probes["fingerprint"].to_numpy(), probes["id"].to_numpy(), min_documents
            )
            return probes.select(["key", "number"]).filter(drop_mask)

        lines = _hashed_lines(docs, self.min_length, id_column, text)
        lines = materialize(
            lines.withColumn("shard", F.pmod("route", F.lit(self.n_shards))).drop(
                "route"
            )
        )
        replica_counts = materialize(
            lines.groupBy("shard").agg(
                F.ceil(F.count("*") / task_probes).alias("copies")
            )
        )
        probes = lookup(lines, replica_counts, ["shard"]).withColumn(
            "copy", F.pmod(F.xxhash64("key", "number"), "copies")
        )
        shards = self.shards.join(replica_counts, "shard").withColumn(
            "copy", F.explode(F.expr("sequence(0L, copies - 1)"))
        )
        return (
            shards.groupBy("shard", "copy")
            .cogroup(probes.drop("copies").groupBy("shard", "copy"))
            .applyInArrow(probe_shard, lines.select("key", "number").schema)
        )


@dataclass(frozen=True)
class _Shard:
    """One index shard: a perfect hash function and the arrays indexed by its slots."""

    function: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    keepers: np.ndarray

    @classmethod
    def from_bytes(cls, data: bytes) -> _Shard:
        *hash_arrays, fingerprints, counts, keeper_ids = np.load(
            io.BytesIO(data)
        ).values()
        return cls(PerfectHash(*hash_arrays), fingerprints, counts, keeper_ids)

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(
            buffer,
            *astuple(self.function),
            self.fingerprints,
            self.counts,
            self.keepers,
        )
        return buffer.getvalue()

    def is_surplus(
        self, fingerprints: np.ndarray, doc_ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Flag the lines that occur in at least ``min_documents`` documents and are kept by a different document."""
        slots = self.function.slots(fingerprints.view(np.uint64))
        is_indexed = self.fingerprints[slots] == fingerprints
        return (
            is_indexed
            & (self.counts[slots] >= min_documents)
            & (self.keepers[slots] != doc_ids)
        )


class _Lines:
    """A batch of texts split into lines. The public arrays cover only normalised lines that meet ``min_length``.

    Each 128-bit line hash is split in half: ``route`` selects the shard and ``fingerprint`` is the key within it.
    """

    def __init__(self, texts: pa.Array, min_length: int) -> None:
        line_lists = pc.split_pattern(texts, "\n")
        self._lines = line_lists.values
        self._offsets = line_lists.offsets.to_numpy()
        normalised = pc.ascii_lower(pc.ascii_trim(self._lines, WHITE_SPACE))
        self._places = np.flatnonzero(
            pc.utf8_length(normalised).to_numpy() >= min_length
        )
        digests = b"".join(
            map(
                xxh3_128_digest,
                normalised.take(self._places).cast(pa.large_binary()).to_pylist(),
            )
        )
        self.routes, self.fingerprints = (
            np.frombuffer(digests, "<i8").reshape(-1, 2).T.copy()
        )
        self.rows = pc.list_parent_indices(line_lists).to_numpy()[self._places]
        self.numbers = (self._places - self._offsets[self.rows]).astype(np.int32)

    def without(self, drop_mask: np.ndarray) -> pa.Array:
        """Rebuild the texts without the hashed lines flagged in ``drop_mask``. ``kept`` is null for unchanged texts."""
        keep_mask = np.ones(len(self._lines), bool)
        keep_mask[self._places[drop_mask]] = False
        n_dropped = segment_sums(~keep_mask, self._offsets)
        offsets = pa.array(sizes_to_offsets(keep_mask)[self._offsets])
        kept_lines = pa.LargeListArray.from_arrays(
            offsets, self._lines.filter(keep_mask), mask=pa.array(n_dropped == 0)
        )
        columns = {
            "kept": pc.binary_join(kept_lines, pa.scalar("\n", self._lines.type)),
            "n_lines": np.diff(self._offsets).astype(np.int64),
            "n_dropped": n_dropped,
        }
        return pa.record_batch(columns).to_struct_array()


def _integer_id(id_column: str) -> Column:
    return F.coalesce(F.col(id_column).cast("bigint"), F.lit(_NO_ID))


def _hashed_lines(
    docs: DataFrame, min_length: int, id_column: str, text: str
) -> DataFrame:
    """Return the document ``key`` and ``id``, line ``number`` and hash of each line that meets ``min_length``."""

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                lines = _Lines(batch["text"][row_slice], min_length)
                doc_columns = {
                    name: batch[name][row_slice].take(lines.rows)
                    for name in ("key", "id")
                }
                line_columns = {
                    "number": lines.numbers,
                    "route": lines.routes,
                    "fingerprint": lines.fingerprints,
                }
                yield pa.record_batch(doc_columns | line_columns)

    ship_library(docs.sparkSession)
    texts = docs.select(
        document_key(id_column, text).alias("key"),
        _integer_id(id_column).alias("id"),
        text_or_empty(text).alias("text"),
    )
    schema = (
        texts.drop("text")
        .schema.add("number", "integer")
        .add("route", "long")
        .add("fingerprint", "long")
    )
    return texts.mapInArrow(hash_lines, schema)


def _build_shard(lines: pa.Table) -> pa.Table:
    fingerprints, counts, keeper_ids = (
        lines[name].to_numpy() for name in ("fingerprint", "count", "keeper")
    )
    # Lines whose fingerprints collide within a shard are indistinguishable. Skip them so they are never dropped.
    _, first_indices, n_occurrences = np.unique(
        fingerprints, return_index=True, return_counts=True
    )
    unique_indices = first_indices[n_occurrences == 1]
    keys = fingerprints[unique_indices].view(np.uint64)
    perfect_hash = PerfectHash.of(keys)
    order = unique_indices[np.argsort(perfect_hash.slots(keys))]
    counts = counts.astype(np.min_scalar_type(counts.max()))
    data = _Shard(
        perfect_hash, fingerprints[order], counts[order], keeper_ids[order]
    ).to_bytes()
    return pa.table(
        {"shard": lines["shard"][:1], "n_bytes": [len(data)], "arrays": [data]}
    )


def _find_lines_to_drop(
    shards: Mapping[int, _Shard],
    n_shards: int,
    lines: _Lines,
    doc_ids: np.ndarray,
    min_documents: int,
) -> np.ndarray:
    """Look up each line in its shard and return a mask of the lines to drop."""
    shard_ids = lines.routes % n_shards
    order = np.argsort(shard_ids)
    unique_shard_ids, starts = np.unique(shard_ids[order], return_index=True)
    drop_mask = np.zeros(len(shard_ids), bool)
    for shard_id, indices in zip(
        unique_shard_ids.tolist(), np.split(order, starts)[1:], strict=True
    ):
        if shard_id in shards:
            drop_mask[indices] = shards[shard_id].is_surplus(
                lines.fingerprints[indices], doc_ids[indices], min_documents
            )
    return drop_mask


def _rewritten(
    docs: DataFrame,
    lines_to_drop: DataFrame,
    id_column: str,
    text: str,
    result_column: str,
) -> DataFrame:
    """Add a struct column with the line counts and the text that remains after removing ``lines_to_drop``."""
    key_column = private_name("key")
    numbers_column = private_name("numbers")
    lines_column = private_name("lines")
    drops_by_doc = lines_to_drop.groupBy(F.col("key").alias(key_column)).agg(
        F.collect_set("number").alias(numbers_column)
    )
    joined = docs.withColumn(key_column, document_key(id_column, text)).join(
        drops_by_doc.hint("shuffle_hash"), key_column, "left"
    )
    dropped_numbers = F.coalesce(numbers_column, F.array())
    kept_numbers = F.array_except(
        F.sequence(F.lit(0), F.size(lines_column) - 1), dropped_numbers
    )
    deduped_text = F.array_join(
        F.transform(kept_numbers, lambda line_number: F.get(lines_column, line_number)),
        "\n",
    )
    result_struct = F.struct(
        deduped_text, F.size(lines_column), F.size(dropped_numbers)
    ).cast(_RESULT_SCHEMA)
    return (
        joined.withColumn(lines_column, F.split(text_or_empty(text), "\n"))
        .withColumn(result_column, result_struct)
        .drop(key_column, numbers_column, lines_column)
    )
