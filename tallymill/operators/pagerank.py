"""Compute PageRank over many independent graphs, with a guaranteed relative error bound.

Start one random walk at every node and end it whenever it would teleport. The expected visit counts
v then satisfy v = 1 + d * P'v, and a node's PageRank is its fraction of its graph's total visits.
Iterating from v = 1 increases v monotonically, and once an iteration adds at most e to any node,
all values are within a relative error e of their limit.

Graphs that fit in one task are iterated as arrays in a single row, with no shuffle between
iterations. Larger graphs are iterated with joins, salting the edges of high out-degree nodes.
"""

from functools import partial
from math import ceil, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_if,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallymill.operators.skew import get_hot_key_threshold, lookup_join
from tallymill.sources.workspace import materialize, materialize_with_cleanup

# Number of iterations after which large graphs are materialized and checked for convergence.
ITERATIONS_PER_PASS = 8

_NODE_KEY = ["graph", "node"]


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-5
) -> DataFrame:
    """Return the `rank` and total edge `weight_in` and `weight_out` for each `graph` and `node`.

    Both inputs are read more than once and must not contain nulls. Each edge has a `graph`, a
    `source` and `target` among that graph's nodes, and a positive integer `weight`. With
    probability `damping` the random walk follows an outgoing edge, chosen by weight; otherwise, or
    at a dangling node, it teleports to a random node of the same graph. `rank` is the node's
    stationary probability, accurate to a relative `tolerance`.
    """
    if not (0 < damping < 1 and 0 < tolerance < 1):
        raise ValueError("damping and tolerance must lie between 0 and 1")
    threshold = get_hot_key_threshold(nodes.sparkSession)
    nodes = materialize(_index_nodes(nodes, edges, threshold))
    sources = nodes.selectExpr(
        *_NODE_KEY, "number AS source", "weight_out", "is_large", "parts"
    )
    # The salt for a hot node's edges comes from their numeric columns, so add a hash of the target.
    out_edges = edges.withColumnRenamed("source", "node").withColumn(
        "spread", xxhash64("target")
    )
    shares = lookup_join(out_edges, sources, _NODE_KEY).select(
        "graph",
        col("target").alias("node"),
        "source",
        (damping * col("weight") / col("weight_out")).alias("share"),
        "is_large",
        "parts",
    )
    # A node's increase per iteration is bounded by the number of walks still active in its graph.
    iterations = ceil(log(tolerance / threshold) / log(damping))
    small_ranks = _pagerank_with_arrays(
        *(df.filter("NOT is_large") for df in (nodes, shares)), iterations
    )
    if nodes.filter("is_large").isEmpty():
        return small_ranks
    rank_large = partial(
        _pagerank_with_joins,
        nodes.filter("is_large"),
        shares.filter("is_large"),
        tolerance,
    )
    return small_ranks.unionByName(
        materialize_with_cleanup(nodes.sparkSession, rank_large)
    )


def _index_nodes(nodes: DataFrame, edges: DataFrame, threshold: int) -> DataFrame:
    """Add edge weight totals and an index column, `number`, to each node.

    The index is zero-based within each small graph and unique across all large graphs.
    """
    endpoints = edges.withColumn("weight", col("weight").cast("long")).selectExpr(
        "graph", "stack(2, source, 0L, weight, target, weight, 0L) AS (node, into, out)"
    )
    degrees = materialize(
        endpoints.union(nodes.selectExpr(*_NODE_KEY, "0L", "0L"))
        .groupBy(*_NODE_KEY)
        .agg(
            F.sum("into").alias("weight_in"),
            F.sum("out").alias("weight_out"),
            count_if(col("out") > 0).alias("links"),
        )
    )
    graphs = degrees.groupBy("graph").agg(
        (F.sum(col("links") + 1) > threshold).alias("is_large")
    )
    flagged = lookup_join(
        degrees, materialize(graphs.filter("is_large")), ["graph"], "left"
    )
    # Each node of a large graph gets its own window partition to avoid skew.
    graph_window = Window.partitionBy(
        "graph", when(col("is_large"), col("node"))
    ).orderBy("node")
    node_index = when(col("is_large"), monotonically_increasing_id()).otherwise(
        col("number")
    )
    return (
        flagged.fillna({"is_large": False})
        .withColumn("number", row_number().over(graph_window) - 1)
        .withColumns({"number": node_index, "parts": F.ceil(col("links") / threshold)})
    )


def _pagerank_with_arrays(
    nodes: DataFrame, shares: DataFrame, iterations: int
) -> DataFrame:
    in_edges = shares.groupBy(*_NODE_KEY).agg(
        sort_array(collect_list(struct("source", "share"))).alias("inflows")
    )
    node_struct = struct("number", "node", "weight_in", "weight_out", "inflows")
    graphs = (
        nodes.join(in_edges, _NODE_KEY, "left")
        .withColumn("inflows", coalesce("inflows", array()))
        .groupBy("graph")
        .agg(sort_array(collect_list(node_struct)).alias("members"))
    )

    def update_visits(visits: Column, _: Column) -> Column:
        def add_contribution(acc: Column, edge: Column) -> Column:
            return acc + get(visits, edge["source"].cast("int")) * edge["share"]

        return transform(
            "members",
            lambda node: aggregate(node["inflows"], lit(1.0), add_contribution),
        )

    initial_visits = array_repeat(lit(1.0), size("members"))
    return (
        graphs.withColumn(
            "visits",
            aggregate(array_repeat(lit(0), iterations), initial_visits, update_visits),
        )
        .withColumn("total", aggregate("visits", lit(0.0), lambda acc, x: acc + x))
        .select("graph", "total", inline(arrays_zip("members", "visits")))
        .selectExpr("graph", "members.*", "visits / total AS rank")
        .drop("number", "inflows")
    )


def _pagerank_with_joins(
    nodes: DataFrame, shares: DataFrame, tolerance: float
) -> DataFrame:
    # Store the target's salt bucket count on each edge so that iterations need no extra join.
    targets = nodes.select(*_NODE_KEY, "number", col("parts").alias("target_parts"))
    salt = pmod(xxhash64("number"), col("parts")).alias("part")
    edges = lookup_join(shares, targets, _NODE_KEY)
    edges = materialize(edges.select("source", salt, "number", "target_parts", "share"))
    initial_visits = nodes.select("number", "parts", lit(1.0).alias("visits"))

    def update_visits(visits: DataFrame) -> DataFrame:
        salted_visits = visits.filter("parts > 0").selectExpr(
            "number AS source", "explode(sequence(0, parts - 1)) AS part", "visits"
        )
        joined = edges.join(salted_visits, ["source", "part"])
        contributions = initial_visits.union(
            joined.selectExpr("number", "target_parts", "visits * share")
        )
        return contributions.groupBy("number", "parts").agg(
            F.sum("visits").alias("visits")
        )

    visits, max_delta = initial_visits, 1.0
    while max_delta > tolerance:
        previous = visits.select("number", col("visits").alias("before"))
        for _ in range(ITERATIONS_PER_PASS):
            visits = update_visits(visits)
        visits = materialize(visits)
        max_delta = (
            visits.join(previous, "number")
            .selectExpr("max(visits - before)")
            .first()[0]
        )

    node_visits = materialize(nodes.join(visits.drop("parts"), "number"))
    totals = node_visits.groupBy("graph").agg(F.sum("visits").alias("total"))
    with_totals = lookup_join(node_visits, materialize(totals), ["graph"])
    return with_totals.selectExpr(
        *_NODE_KEY, "weight_in", "weight_out", "visits / total AS rank"
    )
