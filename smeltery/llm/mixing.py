"""Weighted interleaving of data sources using Pfair scheduling.

Each source's documents are shuffled and split into blocks, which are assigned slots by :mod:`smeltery.llm.pfair`.
After any number of slots, each source deviates from its target share by less than one block.

Sources with the same block count and quota are scheduled as one group, so the data collected to the driver
scales with the number of distinct sizes rather than the number of sources.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm.frames import number_by_share, private_name, expand_struct
from smeltery.llm.pfair import SourceGroup, Schedule
from smeltery.runtime import materialize, create_small_df

_STREAM_TYPES = {
    "source": "string",
    "stream": "bigint",
    "n_blocks": "bigint",
    "blocks_before": "bigint",
}
_PEERS_TYPES = dict.fromkeys(
    (*SourceGroup._fields, "first_stream", "blocks_before"), "bigint"
)

Weights = Mapping[str | None, float] | DataFrame


def schedule_sources(
    docs: DataFrame,
    weights: Weights,
    block_rows: int = 4,
    source: str = "source",
    id_column: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``block`` and ``offset``, and the block's ``release``, ``deadline``, ``slot`` and ``in_mix``.

    The mix consists of the rows where ``in_mix`` is true, ordered by slot and offset within the block. It ends at
    the first slot whose source is exhausted, so no document is repeated. A source's last block may be partial.
    With a quota table, it ends once every source has met its quota (rounded up to whole blocks) or is exhausted.

    All rows are returned. Rows from a source with no weight get nulls and are excluded from the mix. Empty
    sources take no slots. Deadline ties go to the source listed first, or the one with the larger quota.
    Duplicate rows and rows with null ids each get their own position. Empty input gives empty output.

    Args:
        docs: Documents to schedule.
        weights: Mapping from source to its relative share of blocks, where ``None`` covers all unlisted sources,
            including null. Alternatively, a DataFrame of ``source`` (null is its own source) and document ``quota``.
        block_rows: Number of documents per block.
        source: Name of the source column.
        id_column: Name of the column hashed to shuffle the documents within a source.
        seed: Random seed for the shuffle.
    """
    schedule_column = private_name("schedule")
    scheduled = _with_schedule(
        docs, weights, block_rows, source, id_column, seed, schedule_column
    )
    return expand_struct(scheduled, F.col(schedule_column)).drop(schedule_column)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    block_rows: int = 4,
    source: str = "source",
    id_column: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Return the rows that :func:`schedule_sources` puts in the mix, in schedule order, with only the input columns."""
    schedule_column = private_name("schedule")
    scheduled = _with_schedule(
        docs, weights, block_rows, source, id_column, seed, schedule_column
    )
    return (
        scheduled.filter(f"{schedule_column}.in_mix")
        .orderBy(f"{schedule_column}.slot", f"{schedule_column}.offset")
        .drop(schedule_column)
    )


def tempered_weights(
    docs: DataFrame, exponent: float = 0.5, source: str = "source"
) -> DataFrame:
    """Return a ``quota`` per ``source``: its document count, damped by ``exponent`` above the median source size.

    Every source gets its own quota, regardless of its size or the number of sources. Null counts as a source.
    """
    sizes = materialize(_sizes(docs, F.col(source).cast("string")))
    size = F.col("size")
    median_size = _median_size(sizes)
    damped_size = F.when(
        size > median_size,
        F.least(size, median_size * F.pow(size / median_size, exponent)),
    )
    return sizes.select(
        "source", F.round(F.coalesce(damped_size, size)).cast("bigint").alias("quota")
    )


def pfair_period(weights: Sequence[int]) -> list[tuple[int, int, int, int]]:
    """Return (source index, block number, release, deadline) for each slot in one period."""
    schedule = Schedule([SourceGroup(weight, weight) for weight in weights])
    return [entry[:-1] for entry in schedule.slots(0, schedule.period)]


def _sizes(docs: DataFrame, source: Column) -> DataFrame:
    return docs.groupBy(source.alias("source")).agg(F.count("*").alias("size"))


def _median_size(sizes: DataFrame) -> int:
    """Return the exact upper median. The histogram is safe to collect: n documents give under sqrt(2n) distinct sizes."""
    histogram = sorted(sizes.groupBy("size").count().collect())
    cumulative_counts = list(accumulate(row["count"] for row in histogram))
    return next(
        (
            row.size
            for row, n in zip(histogram, cumulative_counts, strict=True)
            if 2 * n > cumulative_counts[-1]
        ),
        1,
    )


def _to_integer_weights(weights: Sequence[float]) -> list[int]:
    """Scale the weights to integers, preserving the exact ratios of their decimal representations."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    scale = math.lcm(*(weight.denominator for weight in exact_weights))
    return [int(weight * scale) for weight in exact_weights]


def _streams_by_weight(
    sizes: DataFrame, weights: Mapping[str | None, float]
) -> tuple[DataFrame, list[SourceGroup]]:
    """Assign stream ids in the order of ``weights``. Each source gets an extra sentinel block that ends the mix."""
    block_counts = dict(sizes.collect())
    names = [name for name in {**weights, None: 0} if name in block_counts]
    block_offsets = list(accumulate((block_counts[name] for name in names), initial=0))
    integer_weights = _to_integer_weights([weights.get(name, 0) for name in names])
    rows = [
        (name, stream_id, block_counts[name], block_offsets[stream_id])
        for stream_id, name in enumerate(names)
    ]
    groups = [
        SourceGroup(weight, block_counts[name] + 1)
        for name, weight in zip(names, integer_weights, strict=True)
    ]
    return create_small_df(sizes.sparkSession, _STREAM_TYPES, rows), groups


def _streams_by_quota(
    sizes: DataFrame, quotas: DataFrame, block_rows: int, seed: int
) -> tuple[DataFrame, list[SourceGroup]]:
    """Assign consecutive stream ids within each group. Weights are quotas in blocks, so one period covers the mix."""
    quota = F.col("quota")
    quota_error = F.raise_error("give finite quotas of 0 or more")
    validated_quota = F.when((quota >= 0) & (quota < math.inf), quota).otherwise(
        quota_error
    )
    source_quotas = quotas.groupBy(F.col("source").cast("string").alias("name")).agg(
        F.sum(validated_quota).alias("quota")
    )
    weight = (
        F.least(F.ceil(F.coalesce(quota, F.lit(0)) / block_rows), "n_blocks")
        .cast("bigint")
        .alias("weight")
    )
    joined = sizes.join(
        source_quotas, F.col("source").eqNullSafe(F.col("name")), "left"
    )
    sources = materialize(joined.select("source", weight, "n_blocks"))

    groups = sorted(
        (
            SourceGroup(*row)
            for row in sources.groupBy("weight", "n_blocks").count().collect()
        ),
        reverse=True,
    )
    rows, n_sources, n_blocks = [], 0, 0
    for group in groups:
        rows.append((*group, n_sources, n_blocks))
        n_sources += group.n_sources
        n_blocks += group.n_sources * group.n_blocks
    grouped = sources.join(
        F.broadcast(create_small_df(sizes.sparkSession, _PEERS_TYPES, rows)),
        ["weight", "n_blocks"],
    )
    start, share = (
        F.col(name) / max(n_sources, 1) for name in ("first_stream", "n_sources")
    )
    ranked = number_by_share(
        grouped, "first_stream", start, share, ["source"], "rank", seed
    )
    stream_exprs = (
        "first_stream + rank AS stream",
        "n_blocks",
        "blocks_before + rank * n_blocks AS blocks_before",
    )
    return materialize(ranked.selectExpr("source", *stream_exprs)), groups


def _with_schedule(
    docs: DataFrame,
    weights: Weights,
    block_rows: int,
    source: str,
    id_column: str,
    seed: int,
    schedule_column: str,
) -> DataFrame:
    """Add the columns of :func:`schedule_sources` as a single struct named by ``schedule_column``."""
    has_quotas = isinstance(weights, DataFrame)
    if block_rows < 1 or not (
        has_quotas or all(0 <= weight < math.inf for weight in weights.values())
    ):
        raise ValueError(
            "give finite weights of 0 or more, and blocks of at least one row"
        )
    spark = docs.sparkSession
    source_key = F.col(source).cast("string")
    name_column, metadata_column, stream_column, rank_column, entry_column = map(
        private_name, ("name", "origin", "stream", "number", "entry")
    )

    if not has_quotas:
        source_names = create_small_df(
            spark, {name_column: "string"}, [(name,) for name in weights]
        )
        docs = docs.join(
            F.broadcast(source_names), source_key == F.col(name_column), "left"
        )
        source_key = F.col(name_column)
    sizes = _sizes(docs, source_key).selectExpr(
        "source", f"(size - 1) DIV {block_rows} + 1 AS n_blocks"
    )
    if has_quotas:
        streams, groups = _streams_by_quota(sizes, weights, block_rows, seed)
    else:
        streams, groups = _streams_by_weight(sizes, weights)

    schedule = Schedule(groups)
    slots = materialize(schedule.table(spark))
    end_slot = schedule.period
    if not has_quotas:
        end_slot = (
            slots.join(F.broadcast(streams), "stream")
            .filter("block = n_blocks")
            .agg(F.min("slot"))
            .first()[0]
            or 0
        )

    stream_metadata = streams.select(
        F.col("stream").alias(stream_column), F.struct("*").alias(metadata_column)
    )
    docs_with_stream = docs.join(
        stream_metadata, source_key.eqNullSafe(F.col(metadata_column)["source"]), "left"
    )
    n_blocks = max(sum(group.n_sources * group.n_blocks for group in groups), 1)
    start, share = (
        F.col(metadata_column)[field] / n_blocks
        for field in ("blocks_before", "n_blocks")
    )
    ranked = number_by_share(
        docs_with_stream, stream_column, start, share, [id_column], rank_column, seed
    )

    block = F.expr(f"{rank_column} DIV {block_rows}")
    entry = F.col(entry_column)
    schedule_struct = F.struct(
        entry["block"].alias("block"),
        F.when(entry.isNotNull(), F.col(rank_column) % block_rows)
        .cast("int")
        .alias("offset"),
        *(entry[field].alias(field) for field in ("release", "deadline", "slot")),
        F.coalesce(entry["slot"] < end_slot, F.lit(False)).alias("in_mix"),
    )
    entries = slots.select(F.struct("*").alias(entry_column))
    joined = ranked.join(
        entries,
        (entry["stream"] == F.col(stream_column)) & (entry["block"] == block),
        "left",
    )
    return joined.withColumn(schedule_column, schedule_struct).drop(
        name_column, metadata_column, stream_column, rank_column, entry_column
    )
