"""Test the graph, similarity, co-occurrence and ranking operators against brute-force results."""

import random
from collections import Counter
from decimal import Decimal
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from smeltery.operators.chunks import chunk_members, explode_range
from smeltery.operators.components import connected_components
from smeltery.operators.cooccurrence import frequent_pairs
from smeltery.operators.ranking import rank_all
from smeltery.operators.similarity import find_similar_pairs
from smeltery.queries.reports import fuzzy_customer_matches
from smeltery.queries.statements import statement
from smeltery.reports.accounts import build_identity_clusters, find_likely_duplicates
from smeltery.runtime import create_small_df
from smeltery.tables import CUSTOMERS
from tests.comparison import run_sql
from tests.rows import customer_row, create_bronze_df, values


def edit_distance(left, right):
    previous = range(len(right) + 1)
    for row, a in enumerate(left, 1):
        current = [row]
        for column, b in enumerate(right):
            current.append(
                min(
                    previous[column] + (a != b),
                    previous[column + 1] + 1,
                    current[-1] + 1,
                )
            )
        previous = current
    return previous[-1]


def brute_force_near_pairs(rows, max_edits):
    pairs = (
        (id_a, id_b, edit_distance(a, b))
        for (id_a, block_a, a), (id_b, block_b, b) in combinations(sorted(rows), 2)
        if block_a == block_b and abs(len(a) - len(b)) <= max_edits
    )
    return [pair for pair in pairs if pair[2] <= max_edits]


def add_random_typos(rng, text):
    """Return the text with up to three random character edits."""
    for _ in range(rng.randrange(4)):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", "a", "b", "é", "🎁"])
            + text[position + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize(
    ("max_edits", "crowd_size"), [(1, 64), (2, 64), (2, 1), (3, 4)]
)
def test_similar_pairs_match_brute_force_on_skewed_data(spark, max_edits, crowd_size):
    rng = random.Random(max_edits)
    base_texts = [
        "",
        "ab",
        "aaaaaa",
        "abé🎁abab",
        "ab aaaaaaaaaaaaaaaaaaaaaaaaa",
        "bbbbbbbbbbbbbbb🎁abbbbbbbbbb",
    ]
    distinct_entries = sorted(
        {
            (rng.choice("xy"), add_random_typos(rng, rng.choice(base_texts)))
            for _ in range(400)
        }
    )
    rows = [(i, block, text) for i, (block, text) in enumerate(distinct_entries)]
    df = create_small_df(
        spark, {"id": "bigint", "block": "string", "text": "string"}, rows
    )
    assert values(
        find_similar_pairs(df, max_edits, crowd_size)
    ) == brute_force_near_pairs(rows, max_edits)


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir"])
def test_fuzzy_matches_equal_brute_force(spark, request, data):
    data_dir = request.getfixturevalue(data)
    labels = [
        tuple(row.values())
        for row in run_sql(data_dir, statement("customer_labels")).to_pylist()
    ]
    assert values(fuzzy_customer_matches(spark, data_dir)) == brute_force_near_pairs(
        labels, 2
    )


def test_fuzzy_matches_compare_full_labels_and_pair_all_duplicates(spark):
    long_prefix = "leave it at the door " * 200
    rows = [customer_row(i, name="Ann Lee") for i in range(300)] + [
        customer_row(300, name=" ANNE  lee", city="OAK")
    ]
    rows += [
        customer_row(i, address=long_prefix + suffix)
        for i, suffix in enumerate(["abc", "a", "xyz"], 301)
    ]
    rows += [
        customer_row(304, name="Ann Lee", city="Ash"),
        customer_row(305, name=" "),
        customer_row(306, name=" "),
    ]
    rows += [customer_row(None)]
    expected = [(a, b, int(b == 300)) for a, b in combinations(range(301), 2)] + [
        (301, 302, 2)
    ]
    assert (
        values(find_likely_duplicates(create_bronze_df(spark, CUSTOMERS, rows)))
        == expected
    )


def test_connected_components_of_long_chains_stars_and_cycles(spark):
    nodes = random.Random(1).sample(range(-2000, 2000), 1500)
    chain = nodes[:700]
    cycle = nodes[700:800]
    star = nodes[800:1400]
    pairs = nodes[1400:]
    expected = [chain, cycle, star, *zip(pairs[::2], pairs[1::2])]
    edges = [*zip(chain, chain[1:]), *zip(cycle, cycle[1:] + cycle[:1]), *expected[3:]]
    edges += [(max(star), leaf) for leaf in star]
    components_df = connected_components(
        create_small_df(spark, {"a": "bigint", "b": "bigint"}, [*edges, (9999, 9999)])
    )
    actual = values(
        components_df.groupBy("leader").agg(
            F.sort_array(F.collect_list("node")).alias("nodes")
        ),
        "nodes",
    )
    assert actual == sorted(map(sorted, expected))


def test_identity_clusters_link_via_superseded_rows_but_not_placeholders(spark):
    # The email addresses are synthetic test data.
    rows = [
        customer_row(5, email="a@x.test", name=None),
        customer_row(4, email=" A@X.test", name=None),
        customer_row(4, name="Bo  Li", address="2 Ash"),
        customer_row(3, name="bo li", address="2 ASH "),
        customer_row(2, email="n/a", name="", address="2 Ash"),
        customer_row(1, email="n/a", name="", address="2 Ash"),
    ]
    clusters_df = build_identity_clusters(create_bronze_df(spark, CUSTOMERS, rows))
    assert values(clusters_df) == [
        (1, 1, 1),
        (2, 2, 1),
        (3, 3, 3),
        (4, 3, 3),
        (5, 3, 3),
    ]


@pytest.mark.parametrize(
    ("min_shared", "large_group"), [(1, 5), (2, 0), (3, 5), (3, 256), (3, 300), (4, 8)]
)
def test_frequent_pairs_are_exact_for_any_large_group_threshold(
    spark, min_shared, large_group
):
    rng = random.Random(min_shared)
    groups = [
        rng.sample(range(40), rng.choice([1, 2, 3, 5, 8, 8, 20])) for _ in range(40)
    ] + [range(300), range(280)]
    rows = [
        (group_id, member) for group_id, group in enumerate(groups) for member in group
    ]
    pair_counts = Counter(
        pair for group in groups for pair in combinations(sorted(group), 2)
    )
    df = create_small_df(spark, {"group_id": "bigint", "member": "bigint"}, rows)
    expected = sorted((*pair, n) for pair, n in pair_counts.items() if n >= min_shared)
    assert values(frequent_pairs(df, min_shared, large_group)) == expected


def test_frequent_pairs_avoid_pair_explosion_for_two_large_groups(spark):
    large_groups_df = spark.range(400_000).selectExpr(
        "id % 2 AS group_id", "id DIV 2 AS member"
    )
    small_group_df = create_small_df(
        spark, {"group_id": "bigint", "member": "bigint"}, [(2, 5), (2, 7), (2, -1)]
    )
    assert values(frequent_pairs(large_groups_df.union(small_group_df), 3)) == [
        (5, 7, 3)
    ]


def test_chunks_are_bounded_and_complete(spark):
    chunks = values(
        chunk_members(spark.range(5000).withColumn("g", F.lit(1)), "g", "id", 100),
        "members",
    )
    assert max(map(len, chunks)) < 200
    assert sorted(member for chunk in chunks for member in chunk) == list(range(5000))


def test_ranges_are_exploded_across_chunk_boundaries(spark):
    ranges_df = create_small_df(
        spark, {"first": "bigint", "last": "bigint"}, [(1, 1), (10, 18), (20, 27)]
    )
    assert values(explode_range(ranges_df, "first", "last", "n", 4), "n") == [
        1,
        *range(10, 19),
        *range(20, 28),
    ]


def test_ranks_and_running_totals_continue_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    cents = [
        rng.choice([500, 500, -1, 10**33 + 1, rng.randrange(1000)]) for _ in range(2000)
    ]
    rows = [(i, Decimal(f"{amount}e-2")) for i, amount in enumerate(cents)]
    df = create_small_df(spark, {"id": "bigint", "amount": "decimal(38,2)"}, rows)
    ranking = rank_all(df, [F.desc("amount"), "id"], "amount")

    ranked_ids = sorted(range(2000), key=lambda i: (-cents[i], i))
    running_totals = [
        Decimal(f"{total}e-2") for total in accumulate(cents[i] for i in ranked_ids)
    ]
    assert values(ranking.rows, "place", "id", "running_total") == list(
        zip(range(1, 2001), ranked_ids, running_totals)
    )
    assert (ranking.n_rows, ranking.total) == (2000, running_totals[-1])
