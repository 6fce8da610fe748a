"""Near-duplicate detection with SimHash and multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012).

Two fingerprints within a small Hamming distance are even closer in at least one of their segments. Each
segment has its own hash table. A fingerprint probes each table with the small Hamming ball around that
segment, and the candidates are verified against all 64 bits.

Only distinct fingerprints are indexed, so exact duplicates add no cost. Oversized buckets are recursively
reindexed on their remaining bits, which avoids all-pairs comparison within them without missing any match.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from smeltery.llm.batches import map_slices, text_or_empty
from smeltery.llm.frames import document_key, filter_documents_by_key
from smeltery.operators.components import connected_components
from smeltery.operators.joins import lookup
from smeltery.runtime import materialize, partition_values

BITS = 64
HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_BUCKET_KEY = ["mask", "bits"]


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bits set in more than half of its shingle hashes, counting duplicates.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(islice(words, start, None) for start in range(width)), strict=False),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1).tobytes(),
        "little",
        signed=True,
    )


def with_fingerprints(
    docs: DataFrame, shingle_words: int = 3, text: str = "text"
) -> DataFrame:
    """Add a ``fingerprint`` column containing each text's 64-bit :func:`simhash` as a signed bigint."""

    def compute_fingerprints(slices: Iterator[pa.Array]) -> Iterator[dict]:
        for texts in slices:
            yield {
                "fingerprint": pa.array(
                    [simhash(text, shingle_words) for text in texts.to_pylist()],
                    pa.int64(),
                )
            }

    return map_slices(
        docs,
        text_or_empty(text).cast("binary"),
        "fingerprint bigint",
        compute_fingerprints,
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Null, empty and blank texts have fingerprint 0 and are matched like any other. Duplicate rows are preserved.
    ``component_id`` is null only if every id in the component is null. Empty input returns an empty result.
    """
    fingerprints, groups = _cluster_fingerprints(
        docs, shingle_words, max_distance, id_column, text
    )
    return lookup(fingerprints, groups, ["fingerprint"]).select(
        F.col("key.id").alias(id_column),
        "fingerprint",
        F.col("keeper.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate to exactly one row per group in :func:`near_duplicate_groups`, keeping the smallest id."""
    _, groups = _cluster_fingerprints(
        docs, shingle_words, max_distance, id_column, text
    )
    return filter_documents_by_key(
        docs, groups.filter("is_keeper").select("keeper"), id_column, text
    )


def hamming_links(
    fingerprints: DataFrame,
    max_distance: int,
    segments: int = 2,
    bucket_size: int = 256,
) -> DataFrame:
    """Return every fingerprint pair (``a``, ``b``) within ``max_distance`` bits. Pairs may appear more than once.

    Args:
        fingerprints: DataFrame with a bigint ``fingerprint`` column of distinct values.
        max_distance: Maximum Hamming distance of a matching pair.
        segments: Number of hash tables. More tables mean smaller Hamming balls but larger buckets.
        bucket_size: Maximum number of candidates verified per probe. Does not affect which pairs are found.
    """
    if not 0 <= max_distance < BITS or segments < 1 or bucket_size < 1:
        raise ValueError(
            f"max_distance must be from 0 to {BITS - 1}, and segments and bucket_size positive"
        )
    # A bucket holds the fingerprints that share the same `bits` under a `mask`. A probe's `guess` is
    # its query fingerprint `a` with all bit flips so far applied.
    postings = fingerprints.select(F.lit(0).alias("mask"), "fingerprint")
    probes = postings.select(
        "mask", F.col("fingerprint").alias("a"), F.col("fingerprint").alias("guess")
    )
    masks, edge_dfs = [0], []
    while masks:
        postings = _build_postings(postings, masks, segments)
        probes = _expand_probes(probes, masks, segments, max_distance)
        if edge_dfs:
            # Deduplicate, since different oversized buckets can produce the same sub-bucket.
            postings, probes = postings.distinct(), probes.distinct()
        bucket_counts = postings.groupBy(*_BUCKET_KEY).agg(F.count("*").alias("crowd"))
        oversized = materialize(bucket_counts.filter(F.col("crowd") > bucket_size))
        masks = partition_values(oversized, "mask")
        small_bucket_postings = (
            lookup(postings, oversized, _BUCKET_KEY, "left_anti") if masks else postings
        )
        edge_dfs.append(_verify_candidates(probes, small_bucket_postings, max_distance))
        if masks:
            postings, probes = (
                materialize(lookup(df, oversized, _BUCKET_KEY, "left_semi"))
                for df in (postings, probes)
            )
    return reduce(DataFrame.union, edge_dfs)


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int, id_column: str, text: str
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``key`` and ``fingerprint``, and each fingerprint's canonical document key (``keeper``)."""
    texts = docs.select(
        document_key(id_column, text).alias("key"), F.col(text).alias("text")
    )
    fingerprints = materialize(with_fingerprints(texts, shingle_words).drop("text"))
    min_key = F.min(F.struct(F.col("key.id").isNull().alias("lacks_id"), "key"))
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(min_key.alias("first"))
    )

    # Use enough segments that every Hamming ball has a radius of at most one.
    edges = hamming_links(
        distinct_fingerprints, max_distance, segments=max(2, max_distance // 2 + 1)
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    labelled = lookup(distinct_fingerprints, components, ["fingerprint"])
    labelled = materialize(
        labelled.withColumn("leader", F.coalesce("leader", "fingerprint"))
    )
    canonical_keys = labelled.groupBy("leader").agg(F.min("first").alias("keeper"))
    return fingerprints, lookup(labelled, canonical_keys, ["leader"]).select(
        "fingerprint",
        F.col("keeper.key").alias("keeper"),
        (F.col("keeper") == F.col("first")).alias("is_keeper"),
    )


def _split_bits_into_segments(mask: int, segments: int) -> list[list[int]]:
    """Split the bits outside ``mask`` into segments. The sign bit is negative so that sums fit in a bigint."""
    unmasked = [
        bit
        for bit in (*(1 << shift for shift in range(BITS - 1)), -1 << BITS - 1)
        if not mask & bit
    ]
    count = min(segments, len(unmasked))
    return [
        unmasked[index * len(unmasked) // count : (index + 1) * len(unmasked) // count]
        for index in range(count)
    ]


def _explode_rules(rules: Sequence[dict[str, int]]) -> Column:
    schema = f"array<struct<{', '.join(f'{name}: bigint' for name in rules[0])}>>"
    return F.explode(F.from_json(F.lit(json.dumps(rules)), schema))


def _build_postings(
    fingerprints: DataFrame, masks: Sequence[int], segments: int
) -> DataFrame:
    """Index each fingerprint in one hash table per segment of the bits outside its bucket's mask."""
    tables = [
        {"parent": mask, "mask": mask | sum(bits)}
        for mask in masks
        for bits in _split_bits_into_segments(mask, segments)
    ]
    return (
        fingerprints.withColumn("rule", _explode_rules(tables))
        .filter("rule.parent = mask")
        .selectExpr("rule.mask", "fingerprint & rule.mask AS bits", "fingerprint")
    )


def _expand_probes(
    probes: DataFrame, masks: Sequence[int], segments: int, max_distance: int
) -> DataFrame:
    """Expand each probe into one probe per point in each segment's Hamming ball.

    If at most d bits differ across m segments, then for some i at most (d - i) / m differ in segment i.
    Matching is symmetric, so a pair is only probed from the side whose first flip lowers its value.
    """
    probe_rules = [
        {
            "parent": mask,
            "mask": mask | sum(bits),
            "flip": sum(flipped),
            "needs": radius * len(segment_bits) + index,
        }
        for mask in masks
        for segment_bits in [_split_bits_into_segments(mask, segments)]
        for index, bits in enumerate(segment_bits)
        for radius in range((max_distance - index) // len(segment_bits) + 1)
        for flipped in combinations(bits, radius)
    ]
    return (
        probes.withColumn("rule", _explode_rules(probe_rules))
        .filter(
            f"rule.parent = mask AND bit_count(a ^ guess) + rule.needs <= {max_distance}"
        )
        .filter("guess != a OR (a ^ rule.flip) <= a")
        .selectExpr(
            "rule.mask",
            "(guess ^ rule.flip) & rule.mask AS bits",
            "a",
            "guess ^ rule.flip AS guess",
        )
    )


def _verify_candidates(
    probes: DataFrame, postings: DataFrame, max_distance: int
) -> DataFrame:
    buckets = postings.groupBy(*_BUCKET_KEY).agg(
        F.collect_list("fingerprint").alias("matches")
    )
    matches_expr = f"filter(matches, b -> bit_count(a ^ b) <= {max_distance} AND (guess != a OR b < a))"
    return lookup(
        probes, buckets.hint("shuffle_hash"), _BUCKET_KEY, "inner"
    ).selectExpr("a", f"explode({matches_expr}) AS b")
