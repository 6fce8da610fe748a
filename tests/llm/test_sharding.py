"""Test k-d tree sharding: size balance, shard boundaries and co-location of duplicates."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from smeltery.llm import queries
from smeltery.llm.sharding import assign_shards, with_text_metadata, write_shards
from smeltery.runtime import create_small_df
from tests.llm.corpus import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    get_executed_plan,
    random_text,
    preserved_columns,
    with_clashing_columns,
)

POINT_TYPES = {"doc_id": "bigint", "x": "double", "y": "double", "size": "bigint"}


def shard_sizes(sharded_df):
    """Return each shard's size in bytes, also asserting that its slots are contiguous."""
    shards = defaultdict(list)
    for shard, slot, size in sharded_df.select("shard", "slot", "size").collect():
        shards[shard].append((slot, size or 1))
    assert all(
        sorted(slot for slot, _ in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    return {shard: sum(size for _, size in rows) for shard, rows in shards.items()}


def reference_shard_assignment(points, sizes, indices, first_shard, n_shards):
    """Map each row index to its shard by fully sorting the rows at every k-d tree node."""
    if n_shards == 1:
        return dict.fromkeys(indices.tolist(), first_shard)
    split_axis = (np.ptp(points[indices], axis=0) / points.std(axis=0)).argmax()
    indices = indices[np.argsort(points[indices, split_axis])]
    n_left_shards = n_shards // 2
    split_index = np.abs(
        np.cumsum([0, *sizes[indices]])
        - sizes[indices].sum() * n_left_shards / n_shards
    ).argmin()
    left_assignment = reference_shard_assignment(
        points, sizes, indices[:split_index], first_shard, n_left_shards
    )
    return left_assignment | reference_shard_assignment(
        points,
        sizes,
        indices[split_index:],
        first_shard + n_left_shards,
        n_shards - n_left_shards,
    )


@pytest.mark.parametrize("n_shards", [1, 5, 8])
def test_shards_match_exact_kd_tree_leaves(spark, n_shards):
    rng = np.random.default_rng(n_shards)
    points = rng.normal(size=(2000, 2)) * [1, 1000]
    sizes = rng.integers(1, 100_000, 2000)
    docs_df = create_small_df(
        spark,
        POINT_TYPES,
        [(i, *points[i].tolist(), int(sizes[i])) for i in range(2000)],
    )
    sharded_df = assign_shards(
        docs_df,
        target_bytes=int(sizes.sum()) // n_shards + 1,
        dimensions=["x", "y"],
        group=None,
    )
    assert dict(
        enumerate(collect_by_id(sharded_df, "shard"))
    ) == reference_shard_assignment(points, sizes, np.arange(2000), 0, n_shards)
    assert all(
        abs(size - sizes.sum() / n_shards) < sizes.max()
        for size in shard_sizes(sharded_df).values()
    )


def test_duplicate_texts_are_colocated_unless_they_would_skew_a_shard(spark):
    rng = random.Random(0)
    texts = [random_text(seed, rng.randrange(5, 40)) for seed in range(500)] * 3 + [
        random_text(-1, 22)
    ] * 750
    sharded_df = assign_shards(
        with_text_metadata(make_documents(spark, texts)), n_shards=8
    )
    sizes = shard_sizes(sharded_df)
    shards_by_text = defaultdict(set)
    for text, shard in collect_by_id(sharded_df, "text", "shard"):
        shards_by_text[text].add(shard)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        texts[-1]
    ]
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) < 1.04 * min(
        sizes.values()
    )


def test_assigns_unique_slots_to_edge_case_rows_and_writes_one_file_per_shard(
    spark, tmp_path
):
    docs_df = with_clashing_columns(
        make_documents(
            spark, EDGE_CASE_TEXTS * 2, ids=[None, *range(len(EDGE_CASE_TEXTS) - 1)] * 2
        )
    )
    sharded_df = assign_shards(with_text_metadata(docs_df), n_shards=4)
    assert sum(shard_sizes(sharded_df).values()) == 2 * sum(
        len((text or "").encode()) + 1 for text in EDGE_CASE_TEXTS
    )
    assert preserved_columns(sharded_df) == set(CLASHING_NAMES) - {
        "size",
        "shard",
        "slot",
    }

    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard_dir in tmp_path.glob("shards/shard=*"):
        (file,) = shard_dir.glob("*.parquet")
        slots = pq.ParquetFile(file).read(["slot"])["slot"].to_pylist()
        assert slots == list(range(len(slots)))


def test_rows_with_invalid_metadata_are_split_evenly(spark):
    degenerate_values = [None, float("nan"), float("inf"), 0.0]
    docs_df = create_small_df(
        spark,
        POINT_TYPES,
        [(i, degenerate_values[i % 4], 0.0, None if i % 2 else -3) for i in range(40)],
    )
    sharded_df = assign_shards(docs_df, n_shards=2, dimensions=["x", "y"], group=None)
    assert sorted(collect_by_id(sharded_df, "shard")) == [0] * 20 + [1] * 20


def test_empty_input_returns_no_rows(spark):
    assert (
        assign_shards(
            with_text_metadata(make_documents(spark, [])), n_shards=8
        ).collect()
        == []
    )


def test_query_balances_shards_without_python_udfs(spark, medium_dir):
    texts = [
        text.encode()
        for text in collect_by_id(
            queries.read_table(spark, medium_dir, "documents"), "text"
        )
    ]
    sharded_df = queries.balanced_shards(spark, medium_dir)
    expected = [(len(text) + 1, zlib.crc32(text), "bytes", None) for text in texts]
    assert (
        collect_by_id(sharded_df, "size", "text_crc32", "law", "grown_shard")
        == expected
    )
    sizes = shard_sizes(sharded_df)
    assert len(sizes) == 8 and max(sizes.values()) < 1.15 * min(sizes.values())
    assert not any(
        keyword in get_executed_plan(sharded_df)
        for keyword in ("Python", "Arrow", "SinglePartition")
    )
