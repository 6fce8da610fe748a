"""Partition similar documents into equal-sized shards with a k-d tree, using only DataFrame functions.

Each node is split along its widest dimension so that the bytes on each side are proportional to that
side's shard count. For an even shard count, the split point is the weighted median. All nodes of a
level are split together, and only a few numbers per document are shuffled to find the split points.

Medians are exact, but no node is sorted in a single task. Its rows are range-partitioned, the total
weight of each range identifies the one containing the median, and only that range is scanned row by row.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from smeltery.llm.frames import number_within_groups, private_name
from smeltery.runtime import materialize, shuffle_partitions

MAX_SHARDS = 1 << 20
TEXT_DIMENSIONS = ("log_size", "log_lines", "bytes_per_character")

# A group larger than this fraction of a shard may be split, since keeping it together would skew shard sizes.
_MAX_UNSPLIT_GROUP_FRACTION = 0.1
# `tie` orders rows within a group. These sentinels sort before and after every row of a group.
_BEFORE_GROUP, _BEHIND_GROUP = -1, 1 << 62
_SPLIT_KEY_TYPE = "struct<value: double, group: bigint, tie: bigint>"


def with_text_metadata(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus 1), ``text_hash`` and the ``TEXT_DIMENSIONS``. Null text is treated as empty."""
    content = F.coalesce(text, F.lit(""))
    size = F.octet_length(content).cast("bigint") + 1
    return docs.withColumns(
        {
            "size": size,
            "text_hash": F.xxhash64(content),
            "log_size": F.log2(size),
            "log_lines": F.log2(size - F.octet_length(F.replace(content, F.lit("\n")))),
            "bytes_per_character": size / (F.char_length(content) + 1),
        }
    )


def assign_shards(
    docs: DataFrame,
    target_bytes: int | None = None,
    n_shards: int | None = None,
    dimensions: Sequence[str] = TEXT_DIMENSIONS,
    size: str = "size",
    group: str | None = "text_hash",
    id_column: str = "doc_id",
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's index within its shard: consecutive from 0, in pseudorandom order.

    Each shard's size differs from the mean by less than the largest row or unsplit group. Rows with the
    same group and dimension values share a shard, unless their total size exceeds 10% of a shard.

    Null or non-finite dimensions are treated as 0, and sizes that are null or below 1 as 1. Ties are
    broken by a hash of group and id. Duplicate rows share a shard and get distinct slots. Empty input
    returns an empty result, and some shards stay empty if there are too few rows.

    Args:
        docs: Rows with metadata columns, such as those added by :func:`with_text_metadata`. The input
            is scanned several times, so materialize metadata that is expensive to compute first.
        target_bytes: Target shard size in bytes.
        n_shards: Number of shards to divide the bytes evenly among. Mutually exclusive with ``target_bytes``.
        dimensions: Numeric columns to split on. Their ranges are compared in units of standard deviation.
        size: Column containing the row size in bytes.
        group: Optional grouping key for rows that should share a shard.
        id_column: Column containing the document id.
    """
    if (target_bytes is None) == (n_shards is None):
        raise ValueError("give either target_bytes or n_shards")
    point_column = private_name("point")
    with_points = docs.withColumn(
        point_column, _build_point(dimensions, size, group or id_column, id_column)
    )
    points = with_points.select(f"{point_column}.*")
    stddevs = (F.stddev_pop(F.col("place")[index]) for index in range(len(dimensions)))
    total_bytes, *scales = points.agg(F.zeroifnull(F.sum("weight")), *stddevs).first()
    n_shards = (
        max(math.ceil(total_bytes / target_bytes), 1) if n_shards is None else n_shards
    )
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"there must be 1 to {MAX_SHARDS} shards")

    # Round so that floating-point summation order across tasks does not affect the choice of split dimension.
    scales = [float(f"{scale or 1:.6g}") for scale in scales]
    units = materialize(
        _indivisible_units(points, _MAX_UNSPLIT_GROUP_FRACTION * total_bytes / n_shards)
    )
    levels = _build_kd_tree(units, n_shards, scales)
    sharded = with_points.withColumn(
        "shard", _find_leaf(F.col(point_column), levels)
    ).drop(point_column)
    return number_within_groups(
        sharded, "shard", [id_column, group or id_column], "slot"
    ).rows


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one Parquet file per shard, sorted by slot. The output directory must not already exist."""
    sharded.repartition("shard").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def _build_point(
    dimensions: Sequence[str], size: str, group: str, id_column: str
) -> Column:
    values = (F.col(name).cast("double") for name in dimensions)
    return F.struct(
        F.array(
            *(F.when(F.abs(value) < math.inf, value).otherwise(0.0) for value in values)
        ).alias("place"),
        F.xxhash64(group).alias("group"),
        F.shiftrightunsigned(F.xxhash64(id_column), 2).alias("tie"),
        F.greatest(F.col(size).cast("bigint"), F.lit(1)).alias("weight"),
    )


def _indivisible_units(points: DataFrame, max_group_weight: float) -> DataFrame:
    """Return one ``point`` per unit that cannot be split: a small group, or one row of an oversized group."""
    groups = materialize(
        points.groupBy("place", "group").agg(F.sum("weight").alias("weight"))
    )
    is_oversized = F.col("weight") > max_group_weight
    # Safe to broadcast: the weight threshold allows at most ten oversized groups per shard.
    oversized_points = points.join(
        F.broadcast(groups.filter(is_oversized)), ["place", "group"], "left_semi"
    )
    row_units = oversized_points.groupBy("place", "group", "tie").agg(
        F.sum("weight").alias("weight")
    )
    units = row_units.unionByName(
        groups.filter(~is_oversized).withColumn("tie", F.lit(_BEFORE_GROUP))
    )
    return units.select(F.struct("place", "group", "tie", "weight").alias("point"))


def _build_kd_tree(
    units: DataFrame, n_shards: int, scales: Sequence[float]
) -> list[dict[int, dict]]:
    """Return a mapping from node id to split for each tree level. A node's id is its lowest shard id."""
    levels, shard_counts = [], {0: n_shards}
    while shard_counts := {
        node: count for node, count in shard_counts.items() if count > 1
    }:
        assigned = units.withColumn("node", _find_leaf(units.point, levels))
        widest = {
            node: index
            for node, index in _widest_dimensions(assigned, scales).items()
            if node in shard_counts
        }
        dimension = _lookup_by_node(widest, "int")
        key = _split_key(units.point, dimension)
        keyed = assigned.filter(dimension.isNotNull()).select(
            "node", key.alias("key"), "point.weight"
        )
        medians = _weighted_medians(
            keyed, {node: count // 2 / count for node, count in shard_counts.items()}
        )
        left_counts = {node: shard_counts[node] // 2 for node in medians}
        levels.append(
            {
                n: {
                    "dimension": widest[n],
                    "key": medians[n],
                    "right": n + left_counts[n],
                }
                for n in medians
            }
        )
        shard_counts = left_counts | {
            node + left: shard_counts[node] - left for node, left in left_counts.items()
        }
    return levels


def _find_leaf(point: Column, levels: Sequence[Mapping[int, dict]]) -> Column:
    """Traverse the tree and return the id of the leaf that contains the point."""

    def descend(node: Column, splits: Column) -> Column:
        split = F.get(splits, node)
        return F.when(
            _split_key(point, split["dimension"]) >= split["key"], split["right"]
        ).otherwise(node)

    tree = _typed_literal(
        list(map(_to_dense_list, levels)),
        f"array<array<struct<dimension: int, key: {_SPLIT_KEY_TYPE}, right: int>>>",
    )
    return F.aggregate(tree, F.lit(0), descend)


def _split_key(point: Column, dimension: Column) -> Column:
    return F.struct(
        F.get(point["place"], dimension), point["group"], point["tie"]
    ).cast(_SPLIT_KEY_TYPE)


def _lookup_by_node(values: Mapping[int, object], value_type: str) -> Column:
    """Look up each row's ``node`` in ``values``, returning null if it is missing."""
    return F.get(
        _typed_literal(_to_dense_list(values), f"array<{value_type}>"), F.col("node")
    )


def _to_dense_list(values: Mapping[int, object]) -> list:
    return [values.get(node) for node in range(max(values, default=0) + 1)]


def _typed_literal(value: list, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _widest_dimensions(units: DataFrame, scales: Sequence[float]) -> dict[int, int]:
    values = [F.col("point.place")[index] / scale for index, scale in enumerate(scales)]
    node_widths = (
        units.groupBy("node")
        .agg(F.array(*(F.max(value) - F.min(value) for value in values)))
        .collect()
    )
    return {node: widths.index(max(widths)) for node, widths in node_widths}


def _weighted_medians(
    keyed: DataFrame, quantiles: Mapping[int, float]
) -> dict[int, dict]:
    """Return the split key closest to each node's target weighted quantile.

    Collects one row per node, plus one per shuffle partition, to the driver.
    """
    partitioned = keyed.repartitionByRange(
        shuffle_partitions(keyed.sparkSession), "node", "key"
    )
    ranges = partitioned.withColumn("range", F.spark_partition_id()).groupBy(
        "node", "range"
    )
    ranges = ranges.agg(
        F.min("key").alias("low"),
        F.max("key").alias("high"),
        F.sum("weight").alias("weight"),
    )
    median_ranges = {
        node: _find_median_range(list(node_ranges), quantiles[node])
        for node, node_ranges in groupby(sorted(ranges.collect()), lambda row: row.node)
    }

    median_range = _lookup_by_node(
        median_ranges,
        f"struct<low: {_SPLIT_KEY_TYPE}, high: {_SPLIT_KEY_TYPE}, missing: double>",
    )
    running_window = (
        Window.partitionBy("node")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    median_units = (
        keyed.filter(F.col("key").between(median_range.low, median_range.high))
        .withColumn(
            "overshoot", F.sum("weight").over(running_window) - median_range.missing
        )
        .filter("overshoot >= 0 AND overshoot < weight")
    )
    return {unit.node: _nearest_boundary(unit) for unit in median_units.collect()}


def _find_median_range(ranges: Sequence[Row], quantile: float) -> dict:
    """Return the range containing the weighted quantile, and the weight from its start to that quantile."""
    remaining_weight = quantile * sum(key_range.weight for key_range in ranges)
    for key_range in ranges:
        if remaining_weight <= key_range.weight:
            break
        remaining_weight -= key_range.weight
    return {
        "low": key_range.low.asDict(),
        "high": key_range.high.asDict(),
        "missing": remaining_weight,
    }


def _nearest_boundary(unit: Row) -> dict:
    key = unit.key.asDict()
    if 2 * unit.overshoot > unit.weight:
        return key
    return key | {
        "tie": _BEHIND_GROUP if key["tie"] == _BEFORE_GROUP else key["tie"] + 1
    }
