"""Cell suppression for two-way tables with totals, so that no sensitive cell can be recovered.

Each row and column of a table, including the totals, defines an equation. Model these as graph
nodes, and each suppressed cell as an edge between its row and its column. The cells on a cycle can
all be adjusted by the same amount without violating any equation, so a suppressed cell is
recoverable if and only if it lies on no cycle, i.e. it is a bridge (Gusfield, 1988).

Whether a cell can be published depends on all cells published before it, so each table is processed
in a single task. The task receives only pre-aggregated cells and runs in roughly linear time.
"""

import sys
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

Edges = Mapping[int, tuple[Hashable, Hashable]]


def with_hidden(cells: DataFrame, table_key: Sequence[str]) -> DataFrame:
    """Add `is_hidden`: true for `is_sensitive` cells and for those suppressed to protect them.

    A cell is identified by `table_key`, `row` and `column`; the last two are strings that also
    distinguish totals. Cells are published in descending order of `worth`, which must have no ties.
    The result is minimal: publishing any one hidden cell would disclose a sensitive cell.
    """

    def compute_hidden_flags(table: pa.Table) -> list[bool]:
        edges = _build_edges(table)
        sensitive = _get_flagged_indices(table, "is_sensitive")
        priorities = table["worth"].to_pylist()
        candidates = sorted(
            edges.keys() - sensitive, key=priorities.__getitem__, reverse=True
        )
        hidden = sensitive | find_cycle_cover(
            _select_edges(edges, sensitive), _select_edges(edges, candidates), given={}
        )
        return [index in hidden for index in range(len(table))]

    return _flag_cells_per_table(cells, table_key, "is_hidden", compute_hidden_flags)


def find_recoverable_cells(cells: DataFrame, table_key: Sequence[str]) -> DataFrame:
    """Return the sensitive `cells` that are published or can be derived from published cells."""

    def compute_known_flags(table: pa.Table) -> list[bool]:
        hidden = _get_flagged_indices(table, "is_hidden")
        protected = hidden - find_bridges(_select_edges(_build_edges(table), hidden))
        return [index not in protected for index in range(len(table))]

    return _flag_cells_per_table(
        cells, table_key, "is_known", compute_known_flags
    ).filter("is_sensitive AND is_known")


def find_cycle_cover(sensitive: Edges, candidates: Edges, given: Edges) -> set[int]:
    """Return the `candidates` needed, besides `given`, to put every `sensitive` edge on a cycle.

    Candidates are dropped greedily, in order, if the remaining ones suffice. This is computed by
    divide and conquer, contracting resolved edges so that the graph shrinks with the candidates.
    """
    edges = {**sensitive, **given}
    unprotected = _select_edges(sensitive, find_bridges(edges) & sensitive.keys())
    if not unprotected or len(candidates) <= 1:
        return set(candidates) if unprotected else set()
    resolved = _select_edges(edges, edges.keys() - unprotected.keys())
    unprotected, candidates = _contract_edges(resolved, unprotected, candidates)
    edge_ids = list(candidates)
    mid = len(candidates) // 2
    first_half = _select_edges(candidates, edge_ids[:mid])
    second_half = _select_edges(candidates, edge_ids[mid:])
    required = find_cycle_cover(unprotected, first_half, given=second_half)
    return required | find_cycle_cover(
        unprotected, second_half, given=_select_edges(first_half, required)
    )


def find_bridges(edges: Edges) -> set[int]:
    """Return the IDs of the edges that lie on no cycle, using an iterative depth-first search."""
    adjacency = defaultdict(list)
    for edge_id, (u, v) in edges.items():
        adjacency[u].append((edge_id, v))
        adjacency[v].append((edge_id, u))

    bridges, discovery_time, low_link = set(), {}, {}
    for root in adjacency:
        stack = [] if root in discovery_time else [(None, root)]
        while stack:
            parent_edge, node = stack[-1]
            low_link.setdefault(
                node, discovery_time.setdefault(node, len(discovery_time))
            )
            if adjacency[node]:
                edge_id, v = adjacency[node].pop()
                if v not in discovery_time:
                    stack.append((edge_id, v))
                elif edge_id != parent_edge:
                    low_link[node] = min(low_link[node], discovery_time[v])
                continue
            stack.pop()
            if stack:
                _, parent = stack[-1]
                low_link[parent] = min(low_link[parent], low_link[node])
                if low_link[node] > discovery_time[parent]:
                    bridges.add(parent_edge)
    return bridges


def _contract_edges(edges: Edges, *graphs: Edges) -> list[Edges]:
    """Return `graphs` with the endpoints of each edge in `edges` merged, using union-find."""
    parents = {}

    def find_root(node: Hashable) -> Hashable:
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node

    for endpoints in edges.values():
        u, v = map(find_root, endpoints)
        if u != v:
            parents[u] = v
    return [
        {
            edge_id: tuple(map(find_root, endpoints))
            for edge_id, endpoints in graph.items()
        }
        for graph in graphs
    ]


def _select_edges(edges: Edges, edge_ids: Iterable[int]) -> Edges:
    return {edge_id: edges[edge_id] for edge_id in edge_ids}


def _flag_cells_per_table(
    cells: DataFrame,
    table_key: Sequence[str],
    flag_column: str,
    compute_flags: Callable[[pa.Table], list[bool]],
) -> DataFrame:
    def with_flag(table: pa.Table) -> pa.Table:
        return table.append_column(
            flag_column, pa.array(compute_flags(table), pa.bool_())
        )

    # Pickle this module by value so that executors do not need the library installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    schema = cells.withColumn(flag_column, lit(None).cast("boolean")).schema
    return cells.groupBy(*table_key).applyInArrow(with_flag, schema)


def _build_edges(table: pa.Table) -> Edges:
    endpoints = zip(table["row"].to_pylist(), table["column"].to_pylist())
    return {
        index: (("row", row), ("column", column))
        for index, (row, column) in enumerate(endpoints)
    }


def _get_flagged_indices(table: pa.Table, flag_column: str) -> set[int]:
    return {
        index for index, is_set in enumerate(table[flag_column].to_pylist()) if is_set
    }
