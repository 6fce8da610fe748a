"""Joins for keys that may be heavily skewed, such as a best-selling product or the guest account."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.id_sets import packed_id
from smeltery.runtime import is_small, materialize_bounded

# Maximum number of bitmap words of missing ids to broadcast. Words with a composite key count double.
MAX_BROADCAST_WORDS = 2_000_000


def lookup(
    rows: DataFrame, dimension: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join ``rows`` to ``dimension`` so that adaptive query execution can split skewed partitions.

    Spark broadcasts the dimension when its runtime size allows. Otherwise it splits a skewed
    partition across tasks, but only if no other operator relies on the join's two shuffles. An
    aggregation on the join key, either on the dimension or right after the join, would share a shuffle
    and disable this optimization. A null-safe comparison partitions differently from an aggregation,
    which keeps the shuffles separate. Null keys still never match, as they are filtered from the dimension.
    """
    non_null_dimension = dimension.filter(
        " AND ".join(f"{key} IS NOT NULL" for key in on)
    )
    aliases = {key: f"_dimension_{key}" for key in on}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return rows.join(
        non_null_dimension.withColumnsRenamed(aliases), condition, how
    ).drop(*aliases.values())


def join_in_slices(
    rows: DataFrame, others: DataFrame, key: str, slices: Column
) -> DataFrame:
    """Inner-join on ``key`` and ``batch``, partitioned so that writing by batch needs no further shuffle.

    ``slices`` partitions each batch by ``key`` on both sides. Spark cannot split a slice, so there must be no hot keys.
    Evaluate the result inside :func:`smeltery.runtime.coarse_joins`.
    """
    left, right = (
        side.withColumn("_slice", slices).repartition("batch", "_slice")
        for side in (rows, others)
    )
    return left.join(right, [key, "batch", "_slice"]).drop("_slice")


def keep_matched(
    rows: DataFrame, others: DataFrame, on: Sequence[str], uses: DataFrame | None = None
) -> DataFrame:
    """Return the rows whose key exists in ``others``. As in a semi join, multiple matches do not duplicate rows."""
    return (
        flag_matched(rows, others, on, "_matched", uses)
        .filter("_matched")
        .drop("_matched")
    )


def anti_join(rows: DataFrame, others: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key is null or does not exist in ``others``."""
    return (
        flag_matched(rows, others, on, "_matched")
        .filter("NOT _matched")
        .drop("_matched")
    )


def flag_matched(
    rows: DataFrame,
    others: DataFrame,
    on: Sequence[str],
    flag_col: str,
    uses: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether each row's key exists in ``others``.

    The first column of ``on`` must be an id. The ids of ``others`` are packed into a bitmap, so far
    more of them fit in a broadcast. As long as they fit, ``rows`` is not shuffled.

    If most keys match, pass ``uses``: a DataFrame that is cheap to read and contains every key in ``rows``.
    The unmatched keys are then computed eagerly. If there are few, only those keys are broadcast.
    Otherwise a bitmap of their hashes is broadcast as a prefilter, and only possibly unmatched rows are shuffled.
    """
    key, *extra_keys = on
    word_index, bit_mask = packed_id(others, key)
    join_keys = ["_word", *extra_keys]
    has_key = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in on))
    probe_df = rows.withColumn("_word", word_index)
    in_bitmap = F.zeroifnull(bit_mask.bitwiseAND(F.col("_bits"))) != 0

    def build_bitmap(ids: DataFrame, out_col: str) -> DataFrame:
        return ids.groupBy(word_index.alias("_word"), *extra_keys).agg(
            F.bit_or(bit_mask).alias(out_col)
        )

    bitmap = build_bitmap(others, "_bits")
    if uses is None or is_small(uses):
        return (
            lookup(probe_df, bitmap, join_keys)
            .withColumn(flag_col, in_bitmap)
            .drop("_word", "_bits")
        )
    referenced = lookup(build_bitmap(uses.filter(has_key), "_used"), bitmap, join_keys)
    missing = materialize_bounded(
        referenced.selectExpr(*join_keys, "_used & ~nvl(_bits, 0) AS _bits").filter(
            "_bits != 0"
        )
    )
    if missing.count() * (2 if extra_keys else 1) <= MAX_BROADCAST_WORDS:
        joined = probe_df.join(F.broadcast(missing), join_keys, "left")
    else:
        joined = _prefiltered_lookup(probe_df, missing, join_keys, bit_mask)
    return joined.select(*rows.columns, (has_key & ~in_bitmap).alias(flag_col))


def fits_broadcast(ids: DataFrame, key: str) -> bool:
    """Return whether the bitmap that :func:`flag_matched` builds from ``ids`` is small enough to broadcast."""
    # A lookup's null-safe join keys take as much memory as composite keys.
    return (
        ids.select(packed_id(ids, key).word).distinct().count() * 2
        <= MAX_BROADCAST_WORDS
    )


def _prefiltered_lookup(
    probe_df: DataFrame, bitmap: DataFrame, place: Sequence[str], bit_mask: Column
) -> DataFrame:
    """Look up ``_bits`` for rows whose ``bit_mask`` may be set in ``bitmap``. Other rows get null without a shuffle.

    Bitmap words are bucketed by a hash of the join keys (``place``) and ORed into a Bloom-style filter small enough
    to broadcast. A bit that is unset in a bucket is unset in all of its words. Each word is also rotated by its
    hash, so that all 64 bits are used regardless of the id distribution.
    """
    dtypes = dict(bitmap.dtypes)
    hash_sql = (
        f"xxhash64({', '.join(f'CAST({name} AS {dtypes[name]})' for name in place)})"
    )
    bucket = F.expr(f"pmod({hash_sql} >> 6, {max(MAX_BROADCAST_WORDS, 1)})")
    shift = F.expr(f"CAST({hash_sql} & 63 AS INT)")

    def rotate_left(bits: Column) -> Column:
        return F.call_function("shiftleft", bits, shift).bitwiseOR(
            F.call_function("shiftrightunsigned", bits, -shift)
        )

    prefilter = bitmap.groupBy(bucket.alias("_slot")).agg(
        F.bit_or(rotate_left(F.col("_bits"))).alias("_screen")
    )
    joined = probe_df.withColumn("_slot", bucket).join(
        F.broadcast(materialize_bounded(prefilter)), "_slot", "left"
    )
    is_absent = F.zeroifnull(rotate_left(bit_mask).bitwiseAND(F.col("_screen"))) == 0
    candidates = lookup(joined.filter(~is_absent), bitmap, place)
    return joined.filter(is_absent).unionByName(candidates, allowMissingColumns=True)


def lookup_as_of(
    rows: DataFrame,
    versions: DataFrame,
    key: str,
    columns: Mapping[str, str],
    uses: DataFrame | None = None,
) -> DataFrame:
    """As-of join each row to the latest version of its key at or before the row's batch.

    Only the distinct keys and batches of ``rows`` enter the window, so each key's partition has at
    most two entries per batch, regardless of how many rows reference it.

    Args:
        rows: Rows with ``key`` and ``batch``. All are kept; those without a version get nulls.
        versions: At most one row per ``key`` and ``batch``.
        key: The join key.
        columns: The columns of ``versions`` to add, mapped to their output names.
        uses: A cheaper DataFrame containing every key and batch in ``rows``, to avoid computing ``rows`` twice.
    """
    return lookup(
        rows,
        versions_as_of(rows if uses is None else uses, versions, key, columns),
        [key, "batch"],
    )


def versions_as_of(
    uses: DataFrame, versions: DataFrame, key: str, columns: Mapping[str, str]
) -> DataFrame:
    """Return one row per ``key`` and ``batch`` in ``uses``, with the columns that :func:`lookup_as_of` would add."""
    version = F.struct(*(F.col(name).alias(alias) for name, alias in columns.items()))
    lookup_keys = (
        uses.select(key, "batch").distinct().withColumn("is_request", F.lit(True))
    )
    timeline = versions.select(
        key, "batch", F.lit(False).alias("is_request"), version.alias("version")
    )
    window = (
        Window.partitionBy(key)
        .orderBy("batch", "is_request")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.unionByName(lookup_keys, allowMissingColumns=True)
        .withColumn("version", F.last("version", ignorenulls=True).over(window))
        .filter("is_request")
        .select(key, "batch", "version.*")
    )
