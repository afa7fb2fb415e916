"""Traverse parent-child hierarchies of any depth, handling orphaned nodes and cycles.

Traversal uses pointer jumping rather than one join per level. Each iteration self-joins the ancestor
pointers to multiply the distance they span, so the iteration count is logarithmic in the depth.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from martwright.errors import DataQualityError
from martwright.functions.columns import ColumnNames, alias_columns, as_list, union_all
from martwright.operators.skew import join_lookup
from martwright.storage.scratch import materialize, release

ROOTED = "rooted"
ORPHANED = "orphaned"
ON_CYCLE = "on_cycle"
UNDER_CYCLE = "under_cycle"

_JUMPS_PER_PASS = 3


class HierarchyBridge(NamedTuple):
    """Ancestor-descendant pairs, and the nodes excluded because they are on or below a cycle."""

    pairs: DataFrame
    cyclic: DataFrame


def trace_roots(df: DataFrame, child_col: str, parent_col: str) -> DataFrame:
    """Resolve each node's ancestor chain, returning ``status``, ``root_id`` and ``depth`` per ``child_col``.

    A chain is ``rooted`` if it ends at a node without a parent and ``orphaned`` if it ends at one
    whose parent has no row; ``root_id`` is that last node. Otherwise the node is ``on_cycle`` or
    ``under_cycle``, ``root_id`` is the smallest node id in the cycle, and ``depth`` is null.
    """
    edges = df.select(col(child_col).alias("node"), col(parent_col).alias("parent"))
    known_nodes = df.select(
        col(child_col).alias("parent"), lit(True).alias("is_listed")
    )
    # ``top`` is the furthest ancestor reached so far, and ``smallest`` is the minimum node id on the path to it.
    chains = materialize(
        edges.join(known_nodes, "parent", "left").selectExpr(
            "node",
            "IF(is_listed, parent, node) AS top",
            "IF(is_listed, 1L, 0L) AS depth",
            "node AS smallest",
            f"CASE WHEN parent IS NULL THEN '{ROOTED}' WHEN is_listed IS NULL THEN '{ORPHANED}' END AS status",
        )
    )
    resolved = chains.where("status IS NOT NULL")
    unresolved = chains.where("status IS NULL")
    converged = False
    while not converged:
        extended, converged = _extend_ancestor_chains(
            unresolved, resolved.unionByName(unresolved)
        )
        resolved = resolved.unionByName(extended.where("status IS NOT NULL"))
        unresolved = extended.where("status IS NULL")
    node_roots = union_all(
        [
            resolved.selectExpr("node", "status", "top AS root_id", "depth"),
            _label_cycles(unresolved),
        ]
    )
    return node_roots.select(
        col("node").alias(child_col), "status", "root_id", col("depth").cast("int")
    )


def build_hierarchy_bridge(
    df: DataFrame,
    child_col: str,
    parent_col: str,
    weight: str | None = None,
    max_depth: int | None = None,
) -> HierarchyBridge:
    """Build a closure table of ``ancestor_id``, ``descendant_id`` and ``depth``, including self-pairs at depth 0.

    A pair's ``weight`` is the product of the edge weights on its path, each stored on the child row.
    Raises if the hierarchy is deeper than ``max_depth``, which guards against an unexpectedly large bridge.
    """
    node_roots = trace_roots(df, child_col, parent_col)
    edge_weight = col(weight).cast("double") if weight else lit(1.0)
    nodes = materialize(
        df.select(child_col, parent_col, edge_weight.alias("weight")).join(
            node_roots, child_col
        )
    )
    hierarchy_depth = nodes.agg(F.max("depth")).first()[0] or 0
    if max_depth is not None and hierarchy_depth > max_depth:
        raise DataQualityError(
            f"The hierarchy is {hierarchy_depth} levels deep; at most {max_depth} were expected."
        )

    self_pairs = nodes.where("depth >= 0").selectExpr(
        f"`{child_col}` AS ancestor_id",
        f"`{child_col}` AS descendant_id",
        "0 AS depth",
        "1D AS weight",
    )
    pairs = nodes.where("depth > 0").selectExpr(
        f"`{parent_col}` AS ancestor_id",
        f"`{child_col}` AS descendant_id",
        "1 AS depth",
        "weight",
    )
    covered_depth = 1
    while covered_depth < hierarchy_depth:
        # Each longer path is one jump of exactly ``covered_depth`` levels plus a known path.
        jumps = pairs.where(col("depth") == covered_depth).alias("jump")
        new_pairs = jumps.join(
            pairs.alias("rest"), expr("jump.ancestor_id = rest.descendant_id")
        ).selectExpr(
            "rest.ancestor_id",
            "jump.descendant_id",
            "jump.depth + rest.depth AS depth",
            "jump.weight * rest.weight AS weight",
        )
        pairs = pairs.unionByName(materialize(new_pairs))
        covered_depth *= 2
    return HierarchyBridge(
        self_pairs.unionByName(pairs),
        nodes.where("depth IS NULL").select(child_col, "status", "root_id"),
    )


def compute_subtree_totals(
    df: DataFrame, child_col: str, parent_col: str, measures: ColumnNames
) -> DataFrame:
    """Return each node's measures and, as ``total_<measure>``, their sums over the node and its descendants.

    Nodes on a cycle all get the total of the cycle and its descendants. Sums propagate up 1, 2, 4, ...
    levels at a time, so unlike a bridge table, no materialized result has more rows than the hierarchy.
    """
    total_cols = {f"total_{name}": name for name in as_list(measures)}
    sums = [F.sum(name).alias(name) for name in total_cols]
    # Removing the edges that form cycles leaves a forest.
    node_roots = df.select(child_col, parent_col, *total_cols.values()).join(
        trace_roots(df, child_col, parent_col), child_col
    )
    ancestor = when(
        (col("depth") > 0) | (col("status") == UNDER_CYCLE), col(parent_col)
    ).alias("above")
    cycle_id = when(col("status") == ON_CYCLE, col("root_id")).alias("cycle")
    nodes = materialize(
        node_roots.select(
            col(child_col).alias("node"), ancestor, cycle_id, *total_cols.values()
        )
    )
    subtotals = nodes.select("node", "above", *alias_columns(total_cols))
    while not (active_nodes := subtotals.where("above IS NOT NULL")).isEmpty():
        contributions = active_nodes.select(col("above").alias("node"), *total_cols)
        next_hops = active_nodes.selectExpr("node AS via", "above")
        next_ancestors = (
            active_nodes.selectExpr("node", "above AS via")
            .join(next_hops, "via")
            .drop("via")
        )
        grouped = union_all(
            [subtotals.drop("above"), contributions, next_ancestors]
        ).groupBy("node")
        previous_subtotals = subtotals
        subtotals = materialize(grouped.agg(F.max("above").alias("above"), *sums))
        release(previous_subtotals)

    result = nodes.drop("above").join(subtotals.drop("above"), "node")
    cycle_nodes = result.where("cycle IS NOT NULL")
    cycle_totals = join_lookup(
        cycle_nodes.drop(*total_cols), cycle_nodes.groupBy("cycle").agg(*sums), "cycle"
    )
    return (
        union_all([result.where("cycle IS NULL"), cycle_totals])
        .drop("cycle")
        .withColumnRenamed("node", child_col)
    )


def _extend_ancestor_chains(
    unresolved: DataFrame, chains: DataFrame
) -> tuple[DataFrame, bool]:
    """Return the extended chains and a convergence flag, true once all unresolved chains have traversed a cycle."""
    next_hops = chains.toDF(*(f"next_{name}" for name in chains.columns))
    extended = unresolved
    for _ in range(_JUMPS_PER_PASS):
        extended = extended.join(next_hops, expr("top = next_node"), "left").selectExpr(
            "node",
            "next_top AS top",
            "depth + next_depth AS depth",
            "least(smallest, next_smallest) AS smallest",
            "next_status AS status",
            "top AS earlier_top",
            "status IS NULL AND (next_status IS NOT NULL OR next_smallest < smallest) AS has_news",
        )
    extended = materialize(extended)
    if not extended.where("has_news").isEmpty():
        return extended.select(*chains.columns), False
    # A jump reduces the number of distinct ``top`` nodes unless all of them are already on cycles.
    convergence_check = extended.where("status IS NULL").selectExpr(
        "count(DISTINCT top) = count(DISTINCT earlier_top)"
    )
    return extended.select(*chains.columns), convergence_check.first()[0]


def _label_cycles(cyclic_chains: DataFrame) -> DataFrame:
    """Label nodes as on or under a cycle. After convergence, the ``top`` values are exactly the nodes on cycles."""
    cycle_nodes = cyclic_chains.join(
        cyclic_chains.select(col("top").alias("node")).distinct(), "node", "left_semi"
    )
    cycle_roots = cyclic_chains.selectExpr("node AS top", "smallest AS root_id")
    return (
        cyclic_chains.select("node", "top")
        .join(cycle_roots, "top")
        .join(cycle_nodes.select("node", lit(ON_CYCLE).alias("status")), "node", "left")
        .fillna(UNDER_CYCLE, "status")
        .drop("top")
    )
