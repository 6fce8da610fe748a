"""Recommend products by popularity, weighted by the customer's category affinity.

Scoring every customer-product pair is unnecessary. Within a category the score follows popularity,
so the top ``n`` unpurchased products are among the first ``n + k``, where ``k`` is the number the
customer has already bought. The same holds for the overall ranking, which covers categories the
customer has never bought from. Scoring only these candidates gives the exact top ``n``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.text import ascii_upper
from smeltery.operators.chunks import explode_range
from smeltery.operators.dedupe import top_per_group
from smeltery.operators.joins import lookup
from smeltery.operators.ranking import rank_all
from smeltery.runtime import materialize

# Pseudo-count that smooths a customer's category affinity toward the overall average.
PRIOR_PURCHASES = 4

# Key of the overall product ranking. Categories are uppercase, so none can collide with it.
_ALL = "all"


def recommend(order_lines: DataFrame, n: int = 10) -> DataFrame:
    """Return, for each customer, the top ``n`` products in ``order_lines`` that they have not yet bought."""
    category = ascii_upper(F.trim(F.coalesce(F.max("category"), F.lit(""))))
    purchases = materialize(
        order_lines.groupBy("customer_id", "product_id").agg(category.alias("category"))
    )
    products = purchases.groupBy("product_id").agg(
        F.count("*").alias("buyers"), F.max("category").alias("category")
    )

    popularity = products.select(
        "product_id",
        "buyers",
        F.explode(F.array("category", F.lit(_ALL))).alias("list"),
    )
    rankings = materialize(
        rank_all(popularity, ["list", F.desc("buyers"), "product_id"]).rows
    )
    candidates = explode_range(
        _candidate_ranges(purchases, rankings, n), "first", "last", "place"
    )
    scores = (
        lookup(candidates, rankings.drop("list"), ["place"], "inner")
        .groupBy("customer_id", "product_id")
        .agg(F.max(F.col("taste") * F.col("buyers")).alias("score"))
        .join(purchases, ["customer_id", "product_id"], "left_anti")
    )
    recommendations = top_per_group(
        scores, ["customer_id"], [F.desc("score"), "product_id"], n
    )
    return recommendations.select("customer_id", "place", "product_id")


def _candidate_ranges(purchases: DataFrame, rankings: DataFrame, n: int) -> DataFrame:
    """Return the candidate rank range for each customer and each ranking they have bought from.

    ``first`` and ``last`` bound the range, and ``taste`` is the customer's affinity weight.
    """
    ranking_stats = rankings.groupBy("list").agg(
        F.min("place").alias("first"),
        F.max("place").alias("end"),
        F.sum("buyers").alias("list_purchases"),
    )
    purchases_by_ranking = lookup(
        purchases, rankings.select("product_id", "list"), ["product_id"]
    )
    counts = purchases_by_ranking.groupBy("customer_id", "list").count()
    baseline_share = F.col("list_purchases") / purchases.select(F.count("*")).scalar()
    affinity = (
        F.when(F.col("list") == _ALL, 0).otherwise(F.col("count") / baseline_share)
        + PRIOR_PURCHASES
    )
    last = F.least(F.col("first") + F.col("count") + (n - 1), F.col("end"))
    return lookup(counts, ranking_stats, ["list"]).select(
        "customer_id", "first", last.alias("last"), affinity.alias("taste")
    )
