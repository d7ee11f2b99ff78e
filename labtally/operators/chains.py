"""Resolve parent links to their root, handling chains of any depth and cycles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtally.operators.joins import lookup_large
from labtally.operators.totals import union_by_name
from labtally.sources.scratch import ScratchDir


def resolve_roots(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Add ``root`` and ``depth`` to edges consisting of a unique ``node`` and its ``parent``.

    Both are null for nodes that are in a cycle or lead into one. Uses pointer jumping: each iteration
    points every unresolved node at its ancestor's ancestor, so a chain of n edges takes about log2(n)
    iterations. Any unresolved acyclic chain resolves at least one node per iteration, so once an
    iteration resolves none, only cycles remain. Many nodes may share an ancestor.
    """
    paths = scratch.hold(
        edges.selectExpr(
            "node", "parent", "parent AS ancestor", "1L AS depth", "false AS ended"
        )
    )
    unresolved_df, resolved_dfs = paths, []
    while True:
        paths = scratch.hold(
            _advance_ancestors(
                unresolved_df, union_by_name(unresolved_df, *resolved_dfs)
            )
        )
        unresolved_df = paths.filter("NOT ended")
        resolved_dfs.append(paths.filter("ended"))
        any_resolved, all_resolved = paths.agg(
            F.bool_or("ended"), F.bool_and("ended")
        ).first()
        if all_resolved or not any_resolved:
            break
    roots_df = union_by_name(*resolved_dfs).select(
        "node", "parent", F.col("ancestor").alias("root"), "depth"
    )
    return union_by_name(roots_df, unresolved_df.select("node", "parent"))


def _advance_ancestors(paths: DataFrame, all_paths: DataFrame) -> DataFrame:
    ancestor_paths = all_paths.selectExpr(
        "node AS ancestor", "ancestor AS beyond", "depth AS more", "ended AS ends"
    )
    return lookup_large(
        paths, ancestor_paths, "ancestor", "left", spread_by=["node"]
    ).selectExpr(
        "node",
        "parent",
        "coalesce(beyond, ancestor) AS ancestor",
        "depth + coalesce(more, 0) AS depth",
        "coalesce(ends, true) AS ended",
    )
