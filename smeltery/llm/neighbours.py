"""Approximate maximum inner product search using a permutation index.

Each vector is represented by its nearest pivots in rank order, and is added with that rank to each of
those pivots' inverted files. A query reads only the files of its own nearest pivots, which is enough
to compute its footrule distance to every vector. The closest candidates are then reranked by exact score
(Amato and Savino, "Approximate similarity search in metric spaces using inverted files", 2008).

Vectors are hash-partitioned by id into shards, each with its own inverted files, so popular pivots and
heavily duplicated vectors do not cause skew. A task searches one shard for one block of queries.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.llm.batches import map_slices, sizes_to_offsets
from smeltery.runtime import materialize, repartition_for_fanout

_MIN_SHARD_ROWS = 1000
_CANDIDATES_PER_RESULT = 8
_MATMUL_BATCH_ROWS = 1024
_SAME_DIRECTION = 1 - 1e-12
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class PermutationIndex:
    """A vector index that can be reused across searches.

    Rows are ignored, both as queries and as candidates, if their id is null or their vector is null,
    all zeros, or has a null or non-finite component. Shorter vectors are zero-padded. Rows are
    deduplicated by id, keeping the lexicographically largest vector.

    Attributes:
        entries: Indexed rows, with columns ``id``, ``vector`` and ``permutation``.
        n_rows: Number of indexed rows.
        pivots: Broadcast matrix of unit vectors.
        prefix: Number of nearest pivots used to represent a vector.
    """

    entries: DataFrame
    n_rows: int
    pivots: Broadcast
    prefix: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        id_column: str = "vec_id",
        vector: str = "embedding",
        n_pivots: int = 1024,
        prefix: int = 128,
    ) -> PermutationIndex:
        """Index all valid rows. Pivots are selected from a sample: the ``4 * n_pivots`` ids with the lowest hashes."""
        valid_vectors = materialize(_filter_valid_vectors(vectors, id_column, vector))
        sample = (
            valid_vectors.orderBy(F.xxhash64("id"), "id").limit(4 * n_pivots).toArrow()
        )
        unit_vectors, _ = _normalise_vectors(
            _to_matrix(sample["vector"].combine_chunks())
        )
        pivots = _farthest_first(unit_vectors, n_pivots)
        broadcast_pivots = valid_vectors.sparkSession.sparkContext.broadcast(pivots)
        prefix = min(prefix, math.ceil(len(pivots) / 4))
        return cls(
            materialize(_with_permutations(valid_vectors, broadcast_pivots, prefix)),
            valid_vectors.count(),
            broadcast_pivots,
            prefix,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        id_column: str = "vec_id",
        vector: str = "embedding",
        rerank_share: float = 0.1,
        skip_own_id: bool = True,
        task_rows: int = 16_384,
    ) -> DataFrame:
        """Return each query's approximate top ``k`` as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

        The score is the exact inner product in double precision, and ties go to the smaller id. If there are
        fewer than ``k`` candidates, all are returned. The result is empty if there are no queries or no candidates.

        Args:
            queries: Query vectors.
            k: Number of neighbours to return per query.
            id_column: Name of the integer id column in ``queries``.
            vector: Name of the vector column in ``queries``.
            rerank_share: Fraction of each shard to score exactly. Higher values improve recall.
            skip_own_id: Whether to exclude the candidate with the same id as the query.
            task_rows: Approximate maximum number of indexed rows, and of queries, that a task holds at a time.
        """
        encoded_queries = materialize(
            _with_permutations(
                _filter_valid_vectors(queries, id_column, vector),
                self.pivots,
                self.prefix,
            )
        )
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        n_shards = max(
            math.ceil(self.n_rows / task_rows),
            min(parallelism, self.n_rows // _MIN_SHARD_ROWS),
            1,
        )
        n_blocks = max(math.ceil(encoded_queries.count() / task_rows), 1)
        n_pivots = len(self.pivots.value)

        def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
            if not shard.num_rows or not query_block.num_rows:
                return _MATCH_SCHEMA.empty_table()
            return _Shard(shard, n_pivots).search(
                query_block, k, rerank_share, skip_own_id
            )

        shards = self.entries.withColumn(
            "shard", _hash_partition_id(n_shards)
        ).withColumn("block", _explode_partition_ids(n_blocks))
        query_blocks = encoded_queries.withColumn(
            "block", _hash_partition_id(n_blocks)
        ).withColumn("shard", _explode_partition_ids(n_shards))
        left, right = (
            repartition_for_fanout(df, "shard", "block").groupBy("shard", "block")
            for df in (shards, query_blocks)
        )
        matches = left.cogroup(right).applyInArrow(
            search_shard, "query_id bigint, vec_id bigint, score double"
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            F.col("rank") <= k
        )


class InvertedFiles:
    """Posting lists that map each pivot to the rows whose prefix contains it, and its position in that prefix."""

    def __init__(self, permutations: np.ndarray, n_pivots: int) -> None:
        self._n_rows, self._prefix = permutations.shape
        pivots = permutations.ravel()
        rows, positions = np.divmod(np.argsort(pivots, kind="stable"), self._prefix)
        bounds = sizes_to_offsets(np.bincount(pivots, minlength=n_pivots))[1:-1]
        self._rows = np.split(rows, bounds)
        self._positions = np.split(positions.astype(np.int16), bounds)
        self._sizes = np.bincount(pivots, minlength=n_pivots)

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Return each row's Spearman footrule distance to ``permutation``. Missing pivots rank just after the prefix.

        Disjoint prefixes have distance ``prefix * (prefix + 1)``, and each shared pivot subtracts
        twice the distance from the later of its two positions to the end of the prefix.
        """
        pivots = permutation.tolist()
        rows = np.concatenate([self._rows[pivot] for pivot in pivots])
        indexed_positions = np.concatenate([self._positions[pivot] for pivot in pivots])
        query_positions = np.repeat(
            np.arange(self._prefix, dtype=np.int16), self._sizes[permutation]
        )
        overlap = np.bincount(
            rows,
            self._prefix - np.maximum(indexed_positions, query_positions),
            self._n_rows,
        )
        return self._prefix * (self._prefix + 1) - 2 * overlap


class _Shard:
    """The indexed rows searched by one task, sorted by id."""

    def __init__(self, entries: pa.Table, n_pivots: int) -> None:
        self._ids, self._vectors, permutations = _to_arrays(entries.sort_by("id"))
        self._files = InvertedFiles(permutations, n_pivots)
        self._lengths = _normalise_vectors(self._vectors)[1]
        self._distinct = _unique_rows(self._vectors)
        prefix = permutations.shape[1]
        # Expected footrule distance between the permutations of two unrelated vectors.
        self._unrelated = (
            prefix * (prefix + 1) * (1 - (2 * prefix + 1) / (3 * n_pivots))
        )

    def search(
        self, query_block: pa.Table, k: int, rerank_share: float, skip_own_id: bool
    ) -> pa.Table:
        n_candidates = max(
            math.ceil(rerank_share * len(self._distinct)), _CANDIDATES_PER_RESULT * k
        )
        matches = []
        for query_id, query, permutation in zip(
            *_to_arrays(query_block, self._vectors.shape[1]), strict=True
        ):
            candidates = self._candidates(
                permutation, min(n_candidates, len(self._distinct))
            )
            if skip_own_id:
                candidates = candidates[self._ids[candidates] != query_id]
            # Unlike a matrix product, this sums every row in the same order, so duplicates get identical scores.
            scores = (self._vectors[candidates] * query).sum(axis=1)
            top_k = np.argsort(-scores, kind="stable")[:k]
            matches.append(
                (
                    np.full(len(top_k), query_id),
                    self._ids[candidates[top_k]],
                    scores[top_k],
                )
            )
        return pa.table(
            [np.concatenate(column) for column in zip(*matches, strict=True)],
            schema=_MATCH_SCHEMA,
        )

    def _candidates(self, permutation: np.ndarray, n_candidates: int) -> np.ndarray:
        """Return the row indices of the top ``n_candidates`` distinct vectors. Duplicates do not count towards the limit.

        Footrule distance only reflects the angle, so the estimated score is scaled by the vector's norm.
        """
        estimated_scores = (
            self._unrelated - self._files.footrule(permutation)
        ) * self._lengths
        return np.flatnonzero(
            estimated_scores
            >= np.partition(estimated_scores[self._distinct], -n_candidates)[
                -n_candidates
            ]
        )


def _filter_valid_vectors(df: DataFrame, id_column: str, vector: str) -> DataFrame:
    df = df.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.col(vector).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    is_non_zero = F.exists("vector", lambda component: component != 0)
    valid_vectors = df.filter(F.col("id").isNotNull() & is_finite & is_non_zero)
    return valid_vectors.groupBy("id").agg(F.max("vector").alias("vector"))


def _farthest_first(unit_vectors: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select up to ``n_pivots`` distinct unit vectors by farthest-first traversal, so no cluster is over-represented."""
    pivot_indices = []
    max_similarity = np.full(len(unit_vectors), -math.inf)
    while (
        len(pivot_indices) < n_pivots
        and max_similarity.min(initial=1) < _SAME_DIRECTION
    ):
        pivot_indices.append(max_similarity.argmin())
        max_similarity = np.maximum(
            max_similarity, unit_vectors @ unit_vectors[pivot_indices[-1]]
        )
    return unit_vectors[pivot_indices]


def _with_permutations(df: DataFrame, pivots: Broadcast, prefix: int) -> DataFrame:
    def find_nearest_pivots(vectors: pa.Array) -> dict:
        unit_vectors, _ = _normalise_vectors(_to_matrix(vectors, pivots.value.shape[1]))
        batches = np.array_split(
            unit_vectors, math.ceil(len(unit_vectors) / _MATMUL_BATCH_ROWS)
        )
        permutations = np.concatenate(
            [
                np.argsort(-batch @ pivots.value.T)[:, :prefix].astype(np.int32)
                for batch in batches
            ]
        )
        return {
            "permutation": pa.ListArray.from_arrays(
                np.arange(len(permutations) + 1) * prefix, permutations.ravel()
            )
        }

    return map_slices(
        df,
        F.col("vector"),
        "permutation array<int>",
        lambda slices: map(find_nearest_pivots, slices),
    )


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))


def _to_arrays(
    table: pa.Table, n_dims: int | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    permutations = (
        pc.list_flatten(table["permutation"]).to_numpy().reshape(table.num_rows, -1)
    )
    return (
        table["id"].to_numpy(),
        _to_matrix(table["vector"].combine_chunks(), n_dims),
        permutations,
    )


def _to_matrix(vectors: pa.Array, n_dims: int | None = None) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to ``n_dims`` (by default, their largest dimension)."""
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=n_dims or 0)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :n_dims]


def _normalise_vectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalised rows and their norms. Rows are scaled first to avoid overflow and underflow."""
    max_abs = np.abs(matrix).max(axis=1, initial=np.finfo(float).tiny, keepdims=True)
    scaled_norms = np.maximum(
        np.linalg.norm(matrix / max_abs, axis=1, keepdims=True), 1.0
    )
    return matrix / max_abs / scaled_norms, (max_abs * scaled_norms).ravel()


def _unique_rows(matrix: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each distinct row."""
    first_indices: dict[bytes, int] = {}
    for index, row in enumerate(matrix):
        first_indices.setdefault(row.tobytes(), index)
    return np.fromiter(first_indices.values(), np.int64)
