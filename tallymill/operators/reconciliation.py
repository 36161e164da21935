"""Reconcile hierarchical values by weighted least squares, so that parts sum to their totals.

Each node has one constraint and therefore one Lagrange multiplier. The multipliers are equivalent
to potentials in an electrical network with the same topology as the forest: `link` is a node's
conductance to its parent (the variance of its total), `ground` is its conductance to ground (the
variance of its own value), and `load` is its residual (its total minus the sum of its parts). The
potential above a root is 0.

The system is solved exactly by tree contraction (Miller and Reif, 1985). Steps alternate between
eliminating leaves (rake) and non-adjacent chain nodes (compress), and the eliminated nodes are then
solved by back substitution. The number of steps is logarithmic in the node count regardless of
depth, and each step is materialized.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallymill.functions import all_not_null
from tallymill.operators.skew import lookup_join
from tallymill.sources.workspace import materialize, materialize_with_cleanup

# Node state at each step. `child` and `child_link` are only valid for nodes with exactly one child.
_NETWORK_FIELDS = (
    "node",
    "parent",
    "link",
    "ground",
    "load",
    "child",
    "child_link",
    "relinked",
)


def reconcile(nodes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add `own_fit` and `total_fit`, where `total_fit` is the sum of `own_fit` over the subtree.

    `group_cols` must be non-null, and each group is a separate forest with one row per `node`.
    `parent` is null or references another node. `total` is the value for the node's subtree, and
    `own` is the value for the node alone, or null if it contributes nothing itself. The fit
    minimises the sum of squared adjustments, each divided by the corresponding `total_variance` or
    `own_variance`, which must be positive. `nodes` must already be materialized.
    """
    potentials = materialize_with_cleanup(
        nodes.sparkSession, lambda: _solve_potentials(nodes, group_cols)
    )
    joined = _with_neighbour_potential(
        _with_neighbour_potential(nodes, potentials, "node"), potentials, "parent"
    )
    own_shift = col("at_node")
    total_shift = col("at_parent") - col("at_node")
    return joined.select(
        *nodes.columns,
        (col("own") + col("own_variance") * own_shift).alias("own_fit"),
        (col("total") + col("total_variance") * total_shift).alias("total_fit"),
    )


def _solve_potentials(nodes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Solve for the `potential` (Lagrange multiplier) of each `node`."""
    node = col("node")
    parent = col("parent")
    link = col("total_variance")
    load = col("total") - zeroifnull("own")
    network = _aggregate_messages(
        nodes,
        group_cols,
        _build_message(
            node=node, parent=parent, link=link, ground=col("own_variance"), load=load
        ),
        _build_message(node=parent, load=-col("total"), child=node, child_link=link),
    )
    eliminated = []
    for step in count():
        should_eliminate = _is_leaf() if step % 2 == 0 else _is_chain_local_max(step)
        if not network.filter(should_eliminate).isEmpty():
            eliminated.append(
                (network.filter(should_eliminate), ["parent", "child"][: 1 + step % 2])
            )
            network = _eliminate_nodes(network, group_cols, should_eliminate)
        elif network.isEmpty():
            break

    potentials = network.select(*group_cols, "node", lit(0.0).alias("potential"))
    for step_nodes, neighbour_cols in reversed(eliminated):
        numerator = col("load")
        for neighbour_col, link in zip(neighbour_cols, ("link", "child_link")):
            step_nodes = _with_neighbour_potential(
                step_nodes, potentials, neighbour_col
            )
            numerator += col(link) * col(f"at_{neighbour_col}")
        solved = step_nodes.select(
            *group_cols, "node", numerator / _total_conductance()
        )
        potentials = materialize(potentials.union(solved))
    return potentials


def _is_leaf() -> Column:
    return col("children") == 0


def _is_chain_local_max(seed: int) -> Column:
    """Match single-child nodes whose hash exceeds both neighbours', so no two are adjacent."""
    node_hash, *neighbour_hashes = (
        xxhash64(lit(seed), name) for name in ("node", "parent", "child")
    )
    return (col("children") == 1) & (node_hash > greatest(*neighbour_hashes))


def _total_conductance() -> Column:
    return col("link") + col("ground") + zeroifnull("child_link")


def _eliminate_nodes(
    network: DataFrame, group_cols: Sequence[str], should_eliminate: Column
) -> DataFrame:
    """Remove the matching nodes and redistribute their `ground` and `load` to their neighbours."""
    node, parent, link, ground, load, child, child_link = map(col, _NETWORK_FIELDS[:-1])
    parent_weight = link / _total_conductance()
    child_weight = child_link / _total_conductance()
    bypass_link = link * child_weight
    to_parent = _build_message(
        node=parent,
        ground=parent_weight * ground,
        load=parent_weight * load,
        child=child,
        child_link=bypass_link,
    )
    to_child = _build_message(
        node=child,
        ground=child_weight * ground,
        load=child_weight * load,
        parent=parent,
        link=bypass_link,
        relinked=1,
    )
    child_info = _build_message(node=parent, child=node, child_link=link)
    to_self = _build_message(
        node=node, parent=parent, link=link, ground=ground, load=load
    )
    return _aggregate_messages(
        network,
        group_cols,
        when(should_eliminate, to_parent).otherwise(child_info),
        when(should_eliminate, to_child).otherwise(to_self),
    )


def _build_message(**fields: Column | int) -> Column:
    return struct(*(lit(fields.get(name)).alias(name) for name in _NETWORK_FIELDS))


def _aggregate_messages(
    df: DataFrame, group_cols: Sequence[str], *messages: Column
) -> DataFrame:
    """Aggregate each row's messages by destination node, combining them before the shuffle."""
    link_priority = when(all_not_null("link"), zeroifnull("relinked"))
    return materialize(
        df.select(*group_cols, inline(array(*messages)))
        .filter(all_not_null("node"))
        .groupBy(*group_cols, "node")
        .agg(
            *(max_by(name, link_priority).alias(name) for name in ("parent", "link")),
            *(zeroifnull(F.sum(name)).alias(name) for name in ("ground", "load")),
            *(F.max(name).alias(name) for name in ("child", "child_link")),
            F.count("child").alias("children"),
        )
        # Drop nodes that were just eliminated but still received a message from their child.
        .filter(all_not_null("link"))
    )


def _with_neighbour_potential(
    df: DataFrame, potentials: DataFrame, neighbour_col: str
) -> DataFrame:
    """Add the neighbour's potential as `at_<neighbour_col>`, or 0 if there is no such node."""
    lookup = potentials.withColumnsRenamed(
        {"node": neighbour_col, "potential": f"at_{neighbour_col}"}
    )
    return lookup_join(df, lookup, lookup.columns[:-1], "left").fillna(
        {f"at_{neighbour_col}": 0.0}
    )
