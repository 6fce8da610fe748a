"""Predict product categories from product names by weighted voting.

Each token in a name votes for the most common category among other products with that token,
weighted by confidence. A product's own label is excluded from the counts (leave-one-out), so a
prediction that differs from the label is evidence that the product may be mislabelled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.text import ascii_upper, trim_to_null
from smeltery.operators.dedupe import latest_per_key, top_per_group
from smeltery.operators.joins import lookup
from smeltery.runtime import materialize
from smeltery.tables import PRODUCTS

_WORD = r"[\p{L}\p{N}]+"

# This empty token is added to every name. It votes for the most common category, which serves as
# the fallback when none of the name's other tokens is known.
_FALLBACK_TOKEN = ""


def predict_categories(products: DataFrame) -> DataFrame:
    """Return the ``known_category`` and name-based ``predicted_category`` for each product's latest record."""
    name_tokens = F.regexp_extract_all(
        F.lower(F.coalesce("product_name", F.lit(""))), F.lit(_WORD), 0
    )
    catalog = materialize(
        latest_per_key(products, PRODUCTS).select(
            "product_id",
            ascii_upper(trim_to_null(F.col("category"))).alias("known_category"),
            F.array_union(name_tokens, F.lit([_FALLBACK_TOKEN])).alias("words"),
        )
    )
    tokens = catalog.select(
        "product_id", "known_category", F.explode("words").alias("word")
    )
    scores = (
        _category_votes(tokens)
        .groupBy("product_id", "category")
        .agg(F.sum("weight").alias("score"))
    )
    predictions = top_per_group(
        scores, ["product_id"], [F.desc("score"), "category"], 1
    )
    return catalog.join(predictions, "product_id", "left").selectExpr(
        "product_id", "known_category", "category AS predicted_category"
    )


def _category_votes(tokens: DataFrame) -> DataFrame:
    counts = (
        tokens.filter("known_category IS NOT NULL")
        .groupBy("word", "known_category")
        .count()
    )
    # Excluding one product can only promote a token's second-ranked category to first, so the top two suffice.
    top_categories = (
        top_per_group(counts, ["word"], [F.desc("count"), F.desc("known_category")], 2)
        .groupBy("word")
        .agg(F.collect_list(F.struct("count", "known_category")).alias("leading"))
    )
    model = (
        counts.groupBy("word")
        .agg(F.sum("count").alias("n_labelled"))
        .join(top_categories, "word")
    )

    label = F.col("known_category")
    leave_one_out_counts = F.transform(
        "leading",
        lambda entry: F.struct(
            (
                entry["count"] - label.eqNullSafe(entry["known_category"]).cast("int")
            ).alias("support"),
            entry["known_category"].alias("category"),
        ),
    )
    n_other_products = F.col("n_labelled") - label.isNotNull().cast("int")
    # Use decimal weights so that scores do not depend on summation order.
    weight = (-F.log1p(-F.col("support") / (n_other_products + 2))).cast(
        "decimal(18,9)"
    )
    return (
        lookup(tokens, model, ["word"], "inner")
        .select(
            "product_id",
            "known_category",
            "n_labelled",
            F.inline(F.array(F.array_max(leave_one_out_counts))),
        )
        .filter("support > 0")
        .select("product_id", "category", weight.alias("weight"))
    )
