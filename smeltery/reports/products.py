"""Product reports: catalog change feed, market basket analysis and ABC revenue classification."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.money import TOTAL_TYPE, total
from smeltery.operators.cooccurrence import frequent_pairs
from smeltery.operators.counting import count_distinct_ids
from smeltery.operators.dedupe import newest_per_batch
from smeltery.operators.history import changes
from smeltery.operators.joins import keep_matched, lookup
from smeltery.operators.ranking import rank_all
from smeltery.runtime import materialize
from smeltery.tables import PRODUCTS

CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def change_feed(products: DataFrame) -> DataFrame:
    """Return new products and changes to name, category or price, with the previous values.

    Batches are not full snapshots, so a product that is absent from a batch has not been deleted.
    """
    return changes(
        newest_per_batch(products, PRODUCTS), "product_id", PRODUCTS.attributes
    ).selectExpr(
        "product_id",
        "batch",
        "if(previous IS NULL, 'new', 'changed') AS change",
        *PRODUCTS.attributes,
        "previous.product_name AS old_name",
        "previous.category AS old_category",
        "previous.price AS old_price",
    )


def bought_together(items: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with their lift."""
    order_products = items.filter("quantity > 0").selectExpr(
        "order_id AS group_id", "product_id AS member"
    )
    baskets = materialize(order_products.dropna().distinct())
    n_orders = count_distinct_ids(baskets, "group_id", "n_orders").scalar()
    frequent_products = (
        baskets.groupBy("member").count().filter(F.col("count") >= min_orders)
    )

    pairs = frequent_pairs(
        keep_matched(baskets, frequent_products, ["member"]), min_orders
    )
    for side in ("a", "b"):
        pairs = lookup(pairs, frequent_products.toDF(side, f"n_{side}"), [side])
    lift = (
        F.col("n_shared").cast("double")
        * n_orders
        / (F.col("n_a").cast("double") * F.col("n_b"))
    )
    return pairs.select("a", "b", "n_shared", "n_a", "n_b", lift).toDF(
        "product_a", "product_b", "n_both", "n_a", "n_b", "lift"
    )


def revenue_classes(line_items: DataFrame) -> DataFrame:
    """Assign ABC classes: A until cumulative revenue reaches 80%, B until 95%, and C for the rest."""
    revenue = (
        line_items.groupBy("product_id")
        .agg(total("total_sales").alias("revenue"))
        .filter("revenue > 0")
    )
    ranking = rank_all(revenue, [F.desc("revenue"), "product_id"], amount="revenue")
    preceding_revenue = F.col("running_total") - F.col("revenue")
    total_revenue = F.lit(str(ranking.total)).cast(TOTAL_TYPE)
    revenue_class = (
        F.when(preceding_revenue * 100 < total_revenue * CLASS_A_PERCENT, "A")
        .when(preceding_revenue * 100 < total_revenue * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranking.rows.select(
        "product_id",
        "place",
        "revenue",
        F.col("running_total").alias("cumulative_revenue"),
        revenue_class.alias("revenue_class"),
    )
