"""Test Pfair source mixing against a slot-by-slot reference schedule."""

import math
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from smeltery.llm import queries
from smeltery.llm.mixing import (
    mix_sources,
    pfair_period,
    schedule_sources,
    tempered_weights,
)
from tests.llm.corpus import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    make_documents,
    get_executed_plan,
    preserved_columns,
    with_clashing_columns,
)


def make_corpus(spark, source_counts):
    sources = list(Counter(source_counts).elements())
    return make_documents(spark, ["text"] * len(sources), sources=sources)


def reference_schedule(weights, n_blocks):
    """Return (source, block, release, deadline) for each slot, stopping when the selected source has no blocks left."""
    shares = {
        source: Fraction(w, sum(weights.values())) for source, w in weights.items()
    }
    n_scheduled = Counter()
    slots = []
    while True:
        blocks = [
            (
                source,
                n_scheduled[source],
                math.floor(n_scheduled[source] / w),
                math.ceil((n_scheduled[source] + 1) / w),
            )
            for source, w in shares.items()
        ]
        next_block = min(
            (block for block in blocks if block[2] <= len(slots)),
            key=lambda block: block[3],
        )
        if next_block[1] == n_blocks[next_block[0]]:
            return slots
        slots.append(next_block)
        n_scheduled[next_block[0]] += 1


@given(st.lists(st.integers(0, 40), max_size=8))
def test_pfair_lag_stays_below_one_block(weights):
    n_scheduled = Counter()
    for slot, (source, _, release, deadline) in enumerate(pfair_period(weights)):
        n_scheduled[source] += 1
        assert release <= slot < deadline
        assert all(
            abs(n_scheduled[i] - Fraction(w * (slot + 1), sum(weights))) < 1
            for i, w in enumerate(weights)
        )


def test_mix_matches_earliest_deadline_first_schedule(spark):
    source_counts = {"web": 900, "books": 200, "code": 100}
    weights = {"web": 7, "books": 3, "code": 1}
    rows = schedule_sources(
        make_corpus(spark, source_counts), weights, block_rows=3
    ).collect()
    blocks = sorted(
        {(r.slot, r.source, r.block, r.release, r.deadline) for r in rows if r.in_mix}
    )
    expected = reference_schedule(
        weights,
        {source: math.ceil(count / 3) for source, count in source_counts.items()},
    )
    assert blocks == [(slot, *block) for slot, block in enumerate(expected)]
    for source, count in source_counts.items():
        assert sorted(
            3 * row.block + row.offset for row in rows if row.source == source
        ) == list(range(count))


def test_order_depends_on_seed_but_not_partitioning(spark, configure):
    docs_df = make_corpus(spark, {"a": 60, "b": 60})
    weights = {"a": 0.75, "b": 0.25}
    mixed_rows = mix_sources(docs_df, weights, block_rows=1).collect()
    assert [row.source for row in mixed_rows] == list("aaab") * 20
    configure({"spark.sql.shuffle.partitions": "3"})
    assert (
        mix_sources(docs_df.repartition(5), weights, block_rows=1).collect()
        == mixed_rows
    )
    assert mix_sources(docs_df, weights, block_rows=1, seed=1).collect() != mixed_rows


def test_unlisted_sources_are_pooled_or_excluded_and_missing_sources_get_no_slots(
    spark,
):
    docs_df = make_corpus(spark, {"a": 4, "b": 2, None: 2})
    pooled_rows = mix_sources(
        docs_df, {"a": 1, "absent": 5, None: 1}, block_rows=1
    ).collect()
    assert [row.source == "a" for row in pooled_rows] == [True, False] * 4
    rows = schedule_sources(docs_df, {"a": 1, "b": 0}).collect()
    assignment_counts = Counter(
        (row.source == "a", row.in_mix, row.slot) for row in rows
    )
    assert assignment_counts == {(True, True, 0): 4, (False, False, None): 4}


def test_tempered_weights_downsample_only_large_sources(spark):
    docs_df = make_corpus(
        spark, {"huge": 1600, "a": 100, "b": 100, "c": 100, "stray": 1, None: 3}
    )
    mixed_counts = Counter(
        row.source for row in mix_sources(docs_df, tempered_weights(docs_df)).collect()
    )
    assert mixed_counts.pop("huge") == pytest.approx(400, abs=8)
    assert mixed_counts == {"a": 100, "b": 100, "c": 100, "stray": 1, None: 3}


def test_retains_rare_null_source_rows_in_large_corpus(spark):
    source_counts = {
        "huge": 160_000,
        "a": 10_000,
        "b": 10_000,
        "c": 10_000,
        "stray": 1,
        None: 3,
    }
    docs_df = make_corpus(spark, source_counts)
    counts_df = (
        mix_sources(docs_df, tempered_weights(docs_df)).groupBy("source").count()
    )
    assert dict(counts_df.collect()) == source_counts | {"huge": 40_000}


def test_weights_are_not_rounded(spark):
    source_counts = {"web": 300, "books": 50, "rare": 2}
    weights = {"web": 0.87654, "books": 0.123459, "rare": 0.000001}
    rows = schedule_sources(
        make_corpus(spark, source_counts), weights, block_rows=1
    ).collect()
    blocks = sorted(
        (r.slot, r.source, r.block, r.release, r.deadline) for r in rows if r.in_mix
    )
    expected = reference_schedule(
        {"web": 876_540, "books": 123_459, "rare": 1}, source_counts
    )
    assert blocks == [(slot, *block) for slot, block in enumerate(expected)]
    assert sorted(row.deadline for row in rows if row.source == "rare") == [
        1_000_000,
        2_000_000,
    ]
    assert all(row.release <= row.slot < row.deadline for row in rows)


def test_long_tail_sources_get_individual_quotas_and_deadlines(spark, configure):
    tail_counts = {f"small{i}": 5 for i in range(1200)}
    docs_df = make_corpus(
        spark, {"huge": 4500, **{f"medium{i}": 80 for i in range(10)}, **tail_counts}
    )
    rows = (
        schedule_sources(docs_df, tempered_weights(docs_df), block_rows=2)
        .filter("in_mix")
        .collect()
    )
    quotas = {"huge": 150, **{f"medium{i}": 20 for i in range(10)}, **tail_counts}
    assert Counter(row.source for row in rows) == quotas

    period = sum(math.ceil(quota / 2) for quota in quotas.values())
    assert sorted(row.slot for row in rows if row.offset == 0) == list(range(period))
    for row in rows:
        share = Fraction(math.ceil(quotas[row.source] / 2), period)
        assert (row.release, row.deadline) == (
            math.floor(row.block / share),
            math.ceil((row.block + 1) / share),
        )
        assert row.release <= row.slot < row.deadline

    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert set(
        schedule_sources(docs_df, tempered_weights(docs_df), block_rows=2)
        .filter("in_mix")
        .collect()
    ) == set(rows)


def test_assigns_unique_positions_to_edge_case_rows_and_preserves_columns(spark):
    docs_df = with_clashing_columns(
        make_documents(
            spark, EDGE_CASE_TEXTS, ids=[None, None, *[1] * (len(EDGE_CASE_TEXTS) - 2)]
        )
    )
    scheduled_df = schedule_sources(docs_df, {"web": 1})
    assert sorted(
        4 * slot + offset
        for slot, offset in scheduled_df.select("slot", "offset").collect()
    ) == [*range(14)]
    assert preserved_columns(scheduled_df) == set(CLASHING_NAMES) - {
        "block",
        "offset",
        "slot",
    }
    mixed_df = mix_sources(docs_df, {"web": 1})
    assert mixed_df.columns == docs_df.columns and preserved_columns(mixed_df) == set(
        CLASHING_NAMES
    )


def test_empty_input_returns_no_rows_and_invalid_weights_raise(spark):
    empty_df = make_documents(spark, [])
    assert mix_sources(empty_df, tempered_weights(empty_df)).collect() == []
    with pytest.raises(ValueError, match="finite weights"):
        mix_sources(empty_df, {"web": -1})


def test_source_mix_query_schedules_every_document(spark, medium_dir):
    scheduled_df = queries.source_mix(spark, medium_dir)
    n_documents = queries.read_table(spark, medium_dir, "documents").count()
    assert scheduled_df.select("slot", "offset").distinct().count() == n_documents
    assert not any(
        keyword in get_executed_plan(scheduled_df)
        for keyword in ("SinglePartition", "NestedLoop")
    )
