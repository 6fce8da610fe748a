"""Tests for the cuckoo filter and the exact deduplication index built on it."""

import hashlib
import random

import pytest

from smeltery.llm.cuckoo import SLOTS, CuckooFilter
from smeltery.llm.exact_dedup import (
    TextIndex,
    drop_exact_duplicates,
    exact_duplicate_groups,
)
from tests.llm.corpus import (
    CLASHING_NAMES,
    collect_by_id,
    make_documents,
    preserved_columns,
    with_clashing_columns,
)


def collect_live_groups(index):
    return {
        bytes(digest): (keep_id, size)
        for digest, keep_id, size in index.groups().collect()
    }


def sha256(text):
    return hashlib.sha256(text.encode()).digest()


def test_filter_finds_stored_entries_with_few_false_positives():
    rng = random.Random(0)
    digests = {entry: rng.getrandbits(64) - 2**63 for entry in range(5000)}
    cuckoo_filter = CuckooFilter.from_bytes(CuckooFilter.holding(digests, 1).to_bytes())
    assert cuckoo_filter.n_nests * SLOTS == 8192
    for entry in range(0, 5000, 2):
        cuckoo_filter.delete(digests[entry], entry)
    assert all(
        (entry in cuckoo_filter.hits(digest)) == (entry % 2 == 1)
        for entry, digest in digests.items()
    )
    assert (
        sum(bool(cuckoo_filter.hits(rng.getrandbits(63))) for _ in range(20_000)) < 10
    )


def test_filter_rejects_inserts_when_full_and_deletes_duplicate_digests_individually():
    cuckoo_filter = CuckooFilter()
    assert all(cuckoo_filter.insert(7, entry) for entry in range(SLOTS))
    cuckoo_filter.delete(7, 1)
    assert cuckoo_filter.hits(7) == [0, 2, 3]
    assert cuckoo_filter.insert(7, 1) and not cuckoo_filter.insert(8, 4)


def test_false_positives_do_not_merge_groups_in_growing_bucket(spark):
    # At this size, about ten texts have a fingerprint collision.
    docs = spark.range(150_000).selectExpr(
        "id AS doc_id", "CAST(id % 120000 AS STRING) AS text"
    )
    group_size_counts = (
        TextIndex.empty(spark, n_buckets=1)
        .insert(docs)
        .groups()
        .groupBy("group_size")
        .count()
    )
    assert dict(group_size_counts.collect()) == {1: 90_000, 2: 30_000}


@pytest.mark.parametrize("store_texts", [True, False])
def test_persisted_index_supports_inserts_and_deletes(spark, tmp_path, store_texts):
    texts = [f"text {i}" for i in range(200)]
    TextIndex.empty(spark, 3, store_texts).insert(
        make_documents(spark, texts)
    ).rows.write.parquet(str(tmp_path / "index"))
    loaded_index = TextIndex(
        spark.read.parquet(str(tmp_path / "index")), 3, store_texts
    )

    after_delete = loaded_index.delete(
        make_documents(spark, [*texts[:100], "TEXT 100", "never seen"])
    )
    expected = {
        sha256(text): (doc_id, 1) for doc_id, text in enumerate(texts) if doc_id > 100
    }
    assert collect_live_groups(after_delete) == expected

    new_texts = ["text 0", "Text 150", *(f"new {i}" for i in range(500))]
    after_insert = after_delete.insert(
        make_documents(spark, new_texts, ids=range(1000, 1502))
    )
    expected |= {
        sha256(text.lower()): (doc_id, 1 + (doc_id == 1001))
        for doc_id, text in enumerate(new_texts, 1000)
    }
    assert collect_live_groups(after_insert) == expected


def test_groups_and_deduplicates_edge_case_rows(spark):
    rows = [
        (1, "Same"),
        (2, "sAME"),
        (2, "sAME"),
        (3, None),
        (4, ""),
        (5, "É"),
        (6, "é"),
        (None, "same"),
    ]
    docs = with_clashing_columns(
        make_documents(
            spark, [text for _, text in rows], ids=[doc_id for doc_id, _ in rows]
        )
    )
    assert collect_by_id(
        exact_duplicate_groups(docs), "keep_id", "group_size", "kept"
    ) == [
        (2, 4, False),
        (2, 4, True),
        (2, 4, True),
        (4, 2, False),
        (4, 2, True),
        (5, 1, True),
        (6, 1, True),
        (2, 4, False),
    ]
    deduplicated_df = drop_exact_duplicates(docs, store_texts=False)
    assert collect_by_id(deduplicated_df, "text") == ["sAME", "", "É", "é"]
    assert deduplicated_df.columns == docs.columns and preserved_columns(
        deduplicated_df
    ) == set(CLASHING_NAMES)
