"""Identity resolution for duplicate customer accounts that key-based deduplication cannot detect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.text import match_form
from smeltery.operators.chunks import chunk_members, explode_pairs
from smeltery.operators.components import connected_components
from smeltery.operators.dedupe import latest_per_key
from smeltery.operators.joins import lookup
from smeltery.operators.similarity import find_similar_pairs
from smeltery.runtime import materialize
from smeltery.tables import CUSTOMERS


def build_identity_clusters(customers: DataFrame) -> DataFrame:
    """Cluster accounts that are transitively linked by a shared email or a shared name and address.

    All source rows are used, including superseded ones. Each account is linked only to the
    smallest customer ID with the same match key, which yields the same components as linking all pairs.
    """
    accounts = customers.filter("customer_id IS NOT NULL")
    email, name, address = (
        match_form(F.col(column)) for column in ("email", "full_name", "address")
    )
    email_key = F.when(F.col("email").contains("@"), F.array(email))
    name_address_key = F.when(
        name.isNotNull() & address.isNotNull(), F.array(name, address)
    )
    match_keys = (
        accounts.select("customer_id", "email", "full_name", "address")
        .distinct()
        .select(
            "customer_id",
            F.explode(F.array(email_key, name_address_key)).alias("trait"),
        )
        .filter("trait IS NOT NULL")
    )
    id_bounds = match_keys.groupBy("trait").agg(
        F.min("customer_id").alias("a"), F.max("customer_id").alias("last")
    )
    edges = lookup(
        match_keys, id_bounds.filter("a < last"), ["trait"], "inner"
    ).selectExpr("a", "customer_id AS b")

    components = connected_components(edges).toDF("customer_id", "leader")
    clusters = components.groupBy("leader").agg(
        F.min("customer_id").alias("smallest"), F.count("*").alias("size")
    )
    return (
        accounts.select("customer_id")
        .distinct()
        .join(lookup(components, clusters, ["leader"]), "customer_id", "left")
        .selectExpr(
            "customer_id",
            "coalesce(smallest, customer_id) AS cluster_id",
            "coalesce(size, 1) AS cluster_size",
        )
    )


def find_likely_duplicates(customers: DataFrame, max_edits: int = 2) -> DataFrame:
    """Find all account pairs in the same city whose latest name and address are within ``max_edits`` edits.

    The search runs on distinct name and address strings; matches are then expanded to the accounts sharing them.
    """
    match_text = F.concat(
        match_form(F.col("full_name")), F.lit("|"), match_form(F.col("address"))
    )
    accounts = materialize(
        latest_per_key(customers, CUSTOMERS)
        .select(
            "customer_id",
            match_form(F.col("city")).alias("block"),
            match_text.alias("text"),
        )
        .dropna()
    )
    distinct_texts = materialize(
        accounts.groupBy("block", "text").agg(
            F.min("customer_id").alias("id"), F.count("*").alias("n")
        )
    )

    exact_matches = distinct_texts.filter("n > 1").selectExpr(
        "id AS id_a", "id AS id_b", "0 AS distance"
    )
    pairs = find_similar_pairs(distinct_texts.drop("n"), max_edits).unionByName(
        exact_matches
    )
    members = chunk_members(
        lookup(accounts, distinct_texts, ["block", "text"]), "id", "customer_id"
    )
    for side in ("a", "b"):
        pairs = lookup(
            pairs,
            members.selectExpr(f"id AS id_{side}", f"members AS {side}"),
            [f"id_{side}"],
            "inner",
        )
    return (
        explode_pairs(pairs, "a", "b")
        .filter("id_a != id_b OR a < b")
        .selectExpr(
            "least(a, b) AS customer_a", "greatest(a, b) AS customer_b", "distance"
        )
    )
