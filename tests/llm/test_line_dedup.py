"""Test line deduplication and its minimal perfect hash function."""

import random

import numpy as np
import pytest

from smeltery.llm.line_dedup import LineIndex, drop_repeated_lines
from smeltery.llm.perfect_hash import PerfectHash
from tests.llm.corpus import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    get_executed_plan,
    preserved_columns,
    with_clashing_columns,
)

FOOTER = "All rights are reserved"


@pytest.mark.parametrize("n_keys", [0, 1, 2, 65, 50_000])
def test_hash_function_is_perfect_minimal_and_compact(n_keys):
    keys = np.random.default_rng(n_keys).integers(0, 2**64, n_keys, np.uint64)
    perfect_hash = PerfectHash.of(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(n_keys))
    assert perfect_hash.slots(np.arange(1000, dtype=np.uint64)).max() < n_keys
    assert perfect_hash.words.nbytes + perfect_hash.ranks.nbytes <= 0.7 * n_keys + 100


@pytest.mark.parametrize(
    "limits", [{}, {"broadcast_bytes": 0}], ids=["broadcast", "too large to broadcast"]
)
def test_drops_only_eligible_duplicate_lines(spark, limits):
    short_line = "é" * 19
    accented_line = "É" * 20
    rare_line = "only in two documents here"
    rows = [
        (
            1,
            f"{FOOTER}\nown\n\t{FOOTER.upper()} \r\n{short_line}\n{rare_line}\n{rare_line}\n{accented_line}\n",
        ),
        (2, FOOTER),
        (3, f"{short_line}\n{rare_line}\n{accented_line}"),
        (3, f"{short_line}\n{rare_line}\n{accented_line}"),
        (4, f"{short_line}\n{FOOTER}\n{FOOTER}\n{accented_line.lower()}"),
        (5, None),
        (6, ""),
        (None, f"nameless\n{FOOTER}"),
    ]
    docs_df = with_clashing_columns(
        make_documents(
            spark, [text for _, text in rows], ids=[doc_id for doc_id, _ in rows]
        )
    )
    deduplicated_df = LineIndex.build(docs_df, shard_lines=1).drop_lines(
        docs_df, **limits
    )
    assert collect_by_id(deduplicated_df, "text", "n_lines", "n_dropped") == [
        (f"own\n{short_line}\n{rare_line}\n{rare_line}\n{accented_line}\n", 8, 2),
        ("", 1, 1),
        (rows[2][1], 3, 0),
        (rows[3][1], 3, 0),
        (rows[4][1], 4, 0),
        (None, 1, 0),
        ("", 1, 0),
        ("nameless", 2, 1),
    ]
    assert preserved_columns(deduplicated_df) == set(CLASHING_NAMES) - {
        "n_lines",
        "n_dropped",
    }


def test_replicated_shard_lookup_matches_broadcast_lookup(spark):
    rng = random.Random(0)
    lines = [FOOTER] * 300 + [f"this is the numbered line {i}" for i in range(600)]
    docs_df = make_documents(
        spark,
        EDGE_CASE_TEXTS + ["\n".join(rng.choices(lines, k=8)) for _ in range(300)],
    )
    index = LineIndex.build(docs_df, shard_lines=100)
    broadcast_df = index.drop_lines(docs_df)
    shuffled_df = index.drop_lines(docs_df, broadcast_bytes=0, task_probes=500)
    assert index.n_shards > 3 and "Exchange" not in get_executed_plan(broadcast_df)
    assert collect_by_id(shuffled_df, "text", "n_lines", "n_dropped") == collect_by_id(
        broadcast_df, "text", "n_lines", "n_dropped"
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(make_documents(spark, [])).collect() == []
