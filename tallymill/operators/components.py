"""Connected components for graphs of any size and shape.

Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014). Neither step increases the edge count or collects a node's neighbours in one task,
and long chains shrink geometrically. Each iteration is materialized, so losing an executor costs
at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from tallymill.operators.skew import lookup_as_struct
from tallymill.sources.workspace import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to its `root`, the smallest node in its component.

    The roots themselves are omitted, so the result is also an edge list with the same components.
    Duplicate and reversed edges are allowed. Self-loops and edges with a null endpoint are
    ignored.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    edges = materialize(edges.filter("node != root"))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    min_neighbour = F.min("root").alias("root")
    degree = count("*").alias("n")
    node_stats = _symmetrize_edges(edges).groupBy("node").agg(min_neighbour, degree)
    return node_stats.filter("root < node AND n > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its smaller endpoint's minimum neighbour, if that is smaller still."""
    joined, min_neighbour = lookup_as_struct(
        edges, col("root"), _min_root_per_node(edges)
    )
    return joined.select("node", coalesce(min_neighbour["root"], "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined, min_neighbour = lookup_as_struct(
        edges, col("node"), _min_root_per_node(edges)
    )
    node = when(col("root") == min_neighbour["root"], col("node")).otherwise(
        col("root")
    )
    return joined.select(
        node.alias("node"), min_neighbour["root"].alias("root")
    ).distinct()


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy(col("node").alias("key")).agg(F.min("root").alias("root"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, root)")
