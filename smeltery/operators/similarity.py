"""Exact edit-distance similarity join that avoids comparing all pairs.

If a text is split into ``k + 1`` segments, ``k`` edits leave at least one unchanged, and it appears in
the other text at one of a few known positions (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2012).
Only texts that share such a segment are compared.

A common segment like "main street" can produce a very large block. Oversized blocks are neither
compared pairwise nor truncated: their texts all share the segment, so the search is repeated within
the block with that segment removed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.operators.counting import union_by_name
from smeltery.operators.joins import lookup
from smeltery.runtime import materialize

MAX_BLOCK_SIZE = 64

SegmentSpec = tuple[int, int, int]
"""The segment index, the length difference (probe text minus indexed text), and the segment's position shift."""


def find_similar_pairs(
    texts: DataFrame, max_edits: int, max_block_size: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Return all pairs of texts in the same block that differ by at most ``max_edits`` code point edits.

    Args:
        texts: ``id``, ``block`` and ``text``, with texts unique within each block. Read several times.
        max_edits: The maximum Levenshtein distance to report.
        max_block_size: How many texts may share a segment before their block is subdivided. This
            affects only performance.

    Returns:
        ``id_a``, ``id_b`` and ``distance``, with ``id_a`` the smaller id.
    """
    candidates = _candidates(texts, max_edits, max_block_size)
    for side in ("a", "b"):
        side_texts = texts.selectExpr(
            f"id AS id_{side}", f"block AS block_{side}", f"text AS text_{side}"
        )
        candidates = lookup(candidates, side_texts, [f"id_{side}"], "inner")
    distance = F.when(
        F.col("block_a") == F.col("block_b"),
        F.levenshtein("text_a", "text_b", max_edits),
    )
    return candidates.select("id_a", "id_b", distance.alias("distance")).filter(
        "distance >= 0"
    )


def _candidates(texts: DataFrame, max_edits: int, max_block_size: int) -> DataFrame:
    """Return the id pairs whose texts are within ``max_edits`` after removing their shared segments."""
    index_specs = [(segment, 0, 0) for segment in range(max_edits + 1)]
    # Texts of equal length match in both directions, so compare each pair only once.
    is_canonical_pair = (F.col("id") < F.col("partner")) | (
        F.length("text") > F.length("partner_text")
    )
    is_similar = F.when(
        is_canonical_pair, F.levenshtein("text", "partner_text", max_edits) >= 0
    )
    index_texts = probe_texts = texts
    pair_dfs = []
    while True:
        index = _explode_segments(index_texts, index_specs, max_edits)
        probes = _explode_segments(
            probe_texts, _probe_segment_specs(max_edits), max_edits
        )
        large_blocks = materialize(
            index.groupBy("block")
            .count()
            .filter(F.col("count") > max_block_size)
            .select("block")
        )
        small_block_index = lookup(index, large_blocks, ["block"], "left_anti").toDF(
            "partner", "block", "partner_text"
        )
        pair_dfs.append(
            lookup(probes, small_block_index, ["block"], "inner")
            .filter(is_similar)
            .select("id", "partner")
        )
        if large_blocks.isEmpty():
            break
        index_texts = materialize(lookup(index, large_blocks, ["block"], "left_semi"))
        probe_texts = materialize(
            lookup(probes, large_blocks, ["block"], "left_semi").distinct()
        )
        # A text can be in several oversized blocks, so its row count may double at each level. Doubling
        # the limit as well stops the search once subdividing would cost more than it saves.
        max_block_size *= 2
    return (
        union_by_name(pair_dfs)
        .selectExpr("least(id, partner) AS id_a", "greatest(id, partner) AS id_b")
        .distinct()
    )


def _probe_segment_specs(max_edits: int) -> list[SegmentSpec]:
    """Return the positions to probe for an unchanged segment of an equal-length or shorter text.

    Some segment ``i`` is unchanged, with at most ``i`` edits before it and ``max_edits - i`` after it.
    """
    return [
        (segment, length_diff, shift)
        for segment in range(max_edits + 1)
        for length_diff in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]


def _explode_segments(
    texts: DataFrame, specs: list[SegmentSpec], max_edits: int
) -> DataFrame:
    """Return one row per text and spec, with the segment hashed into ``block`` and the remainder as ``text``."""
    specs_sql = ", ".join(
        f"struct({segment}, {length_diff}, {shift})"
        for segment, length_diff, shift in specs
    )
    return (
        texts.selectExpr(
            "*",
            "length(text) AS size",
            f"inline(array({specs_sql})) AS (segment, surplus, shift)",
        )
        .selectExpr(
            "*",
            f"CAST((size - surplus) * segment DIV {max_edits + 1} AS INT) + shift AS start",
            f"CAST((size - surplus) * (segment + 1) DIV {max_edits + 1} AS INT) + shift AS stop",
        )
        .filter("size >= surplus AND start >= 0 AND stop <= size")
        .selectExpr(
            "id",
            "xxhash64(block, size - surplus, segment, substring(text, start + 1, stop - start)) AS block",
            "concat(left(text, start), substring(text, stop + 1)) AS text",
        )
    )
