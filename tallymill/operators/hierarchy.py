"""Roll-up aggregation over hierarchies of any depth, which may contain cycles.

A full transitive closure would take quadratic space for a long chain or a large cycle. Instead,
jump tables link each node to its 1st, 2nd, 4th, 8th ... ancestor (binary lifting). Propagating
partial totals through each table once covers every distance exactly once. The number of passes is
logarithmic in the depth, and no intermediate table has more rows than the result.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    when,
)

from tallymill.functions import all_not_null
from tallymill.operators import Measures, build_aggregates
from tallymill.operators.skew import lookup_join
from tallymill.sources.workspace import materialize


def aggregate_subtrees(
    nodes: DataFrame, values: DataFrame, group_cols: Sequence[str], measures: Measures
) -> DataFrame:
    """Aggregate the `measures` of `values` over each node's subtree, separately per group.

    `nodes` has one row per `node`, with its `parent`; a null or unknown parent marks a root.
    `values` has one row per `node` and group; rows for unknown nodes are ignored.
    All nodes in a cycle share one subtree, in which each node is counted once.
    """
    totals, cycle_nodes = _aggregate_and_detect_cycles(
        nodes, values, group_cols, measures
    )
    labelled_totals = materialize(totals.join(cycle_nodes, "node", "left"))
    cycle_totals = (
        labelled_totals.filter(all_not_null("loop"))
        .groupBy("loop", *group_cols)
        .agg(*build_aggregates(measures))
    )
    output_cols = ["node", *group_cols, *measures]
    cycle_node_totals = lookup_join(cycle_nodes, cycle_totals, ["loop"]).select(
        output_cols
    )
    return (
        labelled_totals.filter(col("loop").isNull())
        .select(output_cols)
        .unionByName(cycle_node_totals)
    )


def aggregate_forest(
    nodes: DataFrame, values: DataFrame, group_cols: Sequence[str], measures: Measures
) -> DataFrame:
    """Like `aggregate_subtrees`, but treat cycle nodes as roots. Add `parent`, null for any root."""
    totals, cycle_nodes = _aggregate_and_detect_cycles(
        nodes, values, group_cols, measures
    )
    valid_parents = nodes.select(col("node").alias("parent"))
    edges = lookup_join(
        nodes.join(cycle_nodes, "node", "left_anti"),
        valid_parents,
        ["parent"],
        "left_semi",
    )
    return totals.join(edges.select("node", "parent"), "node", "left")


def find_descendants(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Pair each `node` of `roots`, as `top`, with every descendant `node` other than itself.

    Only the subtrees of `roots` are expanded, by traversing each jump table once in reverse.
    """
    descendants = roots.select(col("node").alias("top"), "node").distinct()
    for jump_table in _build_jump_tables(nodes)[:-1]:
        next_descendants = lookup_join(
            jump_table, descendants.withColumnRenamed("node", "target"), ["target"]
        )
        descendants = materialize(
            descendants.union(next_descendants.select("top", "node")).distinct()
        )
    return descendants.filter(col("top") != col("node"))


def _aggregate_and_detect_cycles(
    nodes: DataFrame, values: DataFrame, group_cols: Sequence[str], measures: Measures
) -> tuple[DataFrame, DataFrame]:
    """Return subtree totals ignoring cycle edges, and each cycle `node` with its cycle id `loop`."""

    def aggregate_by_node(df: DataFrame) -> DataFrame:
        return df.groupBy("node", *group_cols).agg(*build_aggregates(measures))

    *jump_tables, cyclic_jumps = _build_jump_tables(nodes)
    # Every path left in the last table ends in a cycle, and their targets cover all cycle nodes.
    cycle_nodes = materialize(
        cyclic_jumps.select(col("target").alias("node"), "loop").distinct()
    )

    totals = values.join(nodes.select("node"), "node", "left_semi")
    finished_dfs = []
    for jump_table in jump_tables:
        # Propagate totals up to the first node of a cycle, but not along the cycle's edges.
        edges = lookup_join(
            jump_table,
            cycle_nodes.select(col("node").alias("last")),
            ["last"],
            "left_anti",
        )
        joined = materialize(
            totals.join(edges.select("node", "target"), "node", "left")
        )
        # A node without this jump has no longer jump either, so exclude it from later passes.
        finished_dfs.append(joined.filter(~all_not_null("target")).drop("target"))
        active = joined.filter(all_not_null("target"))
        totals = aggregate_by_node(
            active.withColumn("node", explode(array("node", "target")))
        )
    return (
        aggregate_by_node(reduce(DataFrame.unionByName, finished_dfs, totals)),
        cycle_nodes,
    )


def _build_jump_tables(nodes: DataFrame) -> list[DataFrame]:
    """Build jump tables of 1, 2, 4 ... steps, until every remaining path has completed a cycle.

    Each row has the starting `node`, the `target`, the `last` node before the target, the `lowest`
    node visited, and `loop`, the lowest node of the cycle that the path is known to end in.
    """
    edges = nodes.select("node", col("parent").alias("target"))
    valid_targets = nodes.select(col("node").alias("target"))
    base_table = lookup_join(edges, valid_targets, ["target"], "left_semi").withColumns(
        {
            "last": col("node"),
            "lowest": col("node"),
            "loop": lit(None).cast(nodes.schema["node"].dataType),
        }
    )
    jump_tables = [materialize(base_table)]
    while not jump_tables[-1].filter(col("loop").isNull()).isEmpty():
        jump_tables.append(materialize(_double_jump_table(jump_tables[-1])))
    return jump_tables


def _double_jump_table(jump_table: DataFrame) -> DataFrame:
    next_jumps = jump_table.select(
        struct("target", "last", "lowest", "loop").alias("onward"),
        col("node").alias("target"),
    )
    # If both halves have the same lowest node, it was visited twice, so the path has a full cycle.
    detected_cycle = when(col("lowest") == col("onward.lowest"), col("lowest"))
    return lookup_join(jump_table, next_jumps, ["target"]).select(
        "node",
        "onward.target",
        "onward.last",
        least("lowest", "onward.lowest").alias("lowest"),
        coalesce("loop", "onward.loop", detected_cycle).alias("loop"),
    )
