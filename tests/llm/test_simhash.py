"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from smeltery.llm import queries
from smeltery.llm.simhash import (
    drop_near_duplicates,
    hamming_links,
    near_duplicate_groups,
    simhash,
)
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


def plain_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def test_fingerprints_match_bitwise_majority_reference():
    for text in [*EDGE_CASE_TEXTS[:-1], "two words", "a b c d", random_text(0, 40_000)]:
        assert simhash((text or "").encode(), 3) % 2**64 == plain_simhash(text)


@pytest.mark.parametrize(
    ("max_distance", "segments", "bucket_size"),
    [(0, 2, 256), (2, 2, 256), (2, 2, 8), (5, 3, 40)],
)
def test_hamming_links_match_brute_force_despite_bucket_skew(
    spark, max_distance, segments, bucket_size
):
    rng, fingerprints = random.Random(max_distance), set()
    for variable_bits in (range(64), range(9), range(28, 37), range(55, 64)):
        base = rng.getrandbits(64)
        fingerprints |= {
            base ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randrange(5)))
            for _ in range(150)
        }
    fingerprints = sorted(value - 2**63 for value in fingerprints)
    fingerprints_df = create_small_df(
        spark, {"fingerprint": "bigint"}, [[value] for value in fingerprints]
    )
    actual = {
        tuple(sorted(link))
        for link in hamming_links(
            fingerprints_df, max_distance, segments, bucket_size
        ).collect()
    }
    assert actual == {
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(a, b) <= max_distance
    }


def test_near_duplicates_query_matches_brute_force_connected_components(
    spark, tmp_path
):
    words, revisions = random_text(1, 600).split(), []
    for position in range(0, 600, 5):
        words[position] = "changed"
        revisions.append(" ".join(words))
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *revisions,
        *(random_text(seed, 50) for seed in range(30)),
        *["A copy of this"] * 80,
    ]
    random.Random(0).shuffle(texts)
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))

    fingerprints, components = list(map(plain_simhash, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2:
            min_id, max_id = sorted((components[a], components[b]))
            components = [
                min_id if component == max_id else component for component in components
            ]
    assert any(
        hamming_distance(fingerprints[doc_id], fingerprints[root_id]) > 2
        for doc_id, root_id in enumerate(components)
    )
    expected = [
        (f"{value:016x}", component)
        for value, component in zip(fingerprints, components, strict=True)
    ]
    assert (
        collect_by_id(
            queries.near_duplicates(spark, str(tmp_path)), "fingerprint", "component_id"
        )
        == expected
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    long_text = EDGE_CASE_TEXTS[-1]
    other_text = random_text(2, 30)
    rows = [
        (None, long_text),
        (5, long_text + "end"),
        (7, other_text),
        (7, other_text),
        (7, None),
        (9, " "),
        (None, "alone"),
    ]
    docs_df = with_clashing_columns(
        make_documents(
            spark, [text for _, text in rows], ids=[doc_id for doc_id, _ in rows]
        )
    )
    groups = near_duplicate_groups(docs_df).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, groups), key=repr) == [
        (5, 5),
        (7, 7),
        (7, 7),
        (7, 7),
        (9, 7),
        (None, 5),
        (None, None),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert sorted(
        map(tuple, deduplicated_df.select("doc_id", "text").collect()), key=repr
    ) == [rows[i] for i in (1, 2, 4, 6)]
    assert deduplicated_df.columns == docs_df.columns and preserved_columns(
        deduplicated_df
    ) == set(CLASHING_NAMES)
    assert "Exchange" not in get_executed_plan(deduplicated_df).partition("LeftSemi")[0]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []
