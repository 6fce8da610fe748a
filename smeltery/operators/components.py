"""Connected components by iterative graph contraction.

Each iteration rehashes the nodes, assigns every node the lowest-ranked of itself and its neighbours
as its leader, and rewrites the edges between those leaders. The graph shrinks by a constant factor
each time, so a chain takes a logarithmic number of iterations, and converged components drop out
immediately (Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.operators.joins import lookup
from smeltery.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a component label to every node that has an edge to another node.

    Args:
        edges: Undirected edges between the non-null ids ``a`` and ``b``.

    Returns:
        ``node`` and ``leader``, an arbitrary representative node shared by all members of the component.
    """
    edges = materialize(_canonicalise_edges(edges))
    mappings = []
    while not edges.isEmpty():
        leaders = materialize(_elect_leaders(edges, len(mappings)))
        edges = materialize(
            _canonicalise_edges(
                _replace_with_leaders(
                    _replace_with_leaders(edges, "a", leaders), "b", leaders
                )
            )
        )
        mappings.append(leaders)

    labels = mappings.pop() if mappings else edges.toDF("node", "leader")
    for leaders in reversed(mappings):
        labels = _replace_with_leaders(leaders, "leader", labels)
    return labels


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _elect_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    def priority(node: Column) -> Column:
        """Rank by hash, or by id in the first iteration to collapse any star centred on its smallest node."""
        return F.xxhash64(node, F.lit(iteration)) if iteration else node

    a, b = F.col("a"), F.col("b")
    endpoints = edges.select(
        F.explode(F.array(a, b)).alias("node"),
        F.when(priority(a) <= priority(b), a).otherwise(b),
    )
    candidates = endpoints.toDF("node", "leader")
    return candidates.groupBy("node").agg(
        F.min_by("leader", priority(F.col("leader"))).alias("leader")
    )


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their leaders, leaving unmatched nodes unchanged."""
    joined = lookup(df, leaders.toDF(column, "_leader"), [column])
    return joined.withColumn(column, F.coalesce("_leader", column)).drop("_leader")
