"""Exact co-occurrence counts for pairs of members that share a minimum number of groups.

Enumerating the pairs of a very large group takes quadratic time, mostly spent on pairs that co-occur
only once. A pair that shares ``n`` groups must share one outside the ``n - 1`` largest groups of
either member. Each member's largest groups are therefore deferred: candidates are generated from the
remaining groups, and the deferred groups are only probed for those candidates. This is prefix
filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006), and it has no false negatives.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.operators.chunks import chunk_members, explode_pairs
from smeltery.operators.dedupe import top_per_group
from smeltery.operators.joins import lookup
from smeltery.runtime import materialize, repartition_for_fanout

LARGE_GROUP = 1000


def frequent_pairs(
    memberships: DataFrame, min_shared: int, large_group: int = LARGE_GROUP
) -> DataFrame:
    """Return the pairs of members that share at least ``min_shared`` groups.

    Args:
        memberships: Distinct, non-null ``group_id`` and ``member`` rows. Read several times.
        min_shared: The minimum number of shared groups for a pair to be returned.
        large_group: The size above which a group may be deferred. Affects performance only.

    Returns:
        ``a``, ``b`` and ``n_shared``, where ``a < b``.
    """
    large_groups = materialize(
        memberships.groupBy("group_id").count().filter(F.col("count") > large_group)
    )
    pairs = _pairs_of_small_groups(
        lookup(memberships, large_groups, ["group_id"], "left_anti")
    )
    is_frequent = F.col("n_shared") >= min_shared
    if large_groups.isEmpty():
        return _count_pairs(pairs).filter(is_frequent)

    large_group_members = materialize(
        lookup(memberships, large_groups, ["group_id"], "inner")
    )
    deferred = top_per_group(
        large_group_members, ["member"], [F.desc("count"), "group_id"], min_shared - 1
    )
    remaining = large_group_members.join(deferred, ["group_id", "member"], "left_anti")
    candidates = _count_pairs(pairs.unionByName(_pairs_of_large_groups(remaining)))
    counts = candidates.unionByName(
        _complete_candidate_counts(candidates, deferred, large_group_members)
    ).filter(is_frequent)
    return counts.groupBy("a", "b").agg(F.max("n_shared").alias("n_shared"))


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(F.count("*").alias("n_shared"))


def _pairs_of_small_groups(memberships: DataFrame) -> DataFrame:
    groups = (
        repartition_for_fanout(memberships, "group_id")
        .groupBy("group_id")
        .agg(F.sort_array(F.collect_list("member")).alias("all"))
    )
    exploded = groups.select("all", F.posexplode("all").alias("position", "a"))
    return exploded.select(
        "a", F.explode(F.slice("all", F.col("position") + 2, F.size("all"))).alias("b")
    )


def _pairs_of_large_groups(memberships: DataFrame) -> DataFrame:
    chunks = chunk_members(memberships, "group_id", "member")
    left, right = (
        chunks.selectExpr("group_id", f"members AS {side}") for side in ("a", "b")
    )
    return (
        explode_pairs(lookup(left, right, ["group_id"]), "a", "b")
        .filter("a < b")
        .select("a", "b")
    )


def _complete_candidate_counts(
    candidates: DataFrame, deferred: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Return full counts for the candidate pairs that also share a group deferred for either member."""
    groups_by_member = deferred.groupBy("member").agg(
        F.collect_list("group_id").alias("groups")
    )
    for side in ("a", "b"):
        candidates = lookup(
            candidates, groups_by_member.toDF(side, f"groups_{side}"), [side], "inner"
        )
    other_member = F.when(
        F.array_contains("groups_a", F.col("group_id")), F.col("b")
    ).otherwise(F.col("a"))
    return (
        candidates.withColumn(
            "group_id", F.explode(F.array_union("groups_a", "groups_b"))
        )
        .withColumn("member", other_member)
        .transform(
            lookup,
            memberships.select("group_id", "member"),
            ["group_id", "member"],
            "left_semi",
        )
        .groupBy("a", "b")
        .agg((F.max("n_shared") + F.count("*")).alias("n_shared"))
    )
