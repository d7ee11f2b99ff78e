"""Connected components by alternating large-star and small-star steps.

Both steps preserve connectivity and redirect edges towards smaller ids, until each component is a star
rooted at its minimum id (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtally.llm.groups import with_group_totals
from labtally.sources.scratch import ScratchDir


def connected_components(input_edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return ``id`` and ``component`` (the minimum reachable id) for every node connected to a smaller id.

    ``input_edges`` has two id columns. Edge direction, duplicates, self-loops and null endpoints are ignored.
    Each iteration is checkpointed to ``scratch``, so losing an executor recomputes only part of one iteration.
    """
    valid_edges = input_edges.toDF("one", "other").filter(
        F.col("one") != F.col("other")
    )
    oriented_edges = valid_edges.select(
        F.greatest("one", "other").alias("node"),
        F.least("one", "other").alias("neighbour"),
    )
    edges = scratch.hold(oriented_edges)
    while not _is_star_forest(edges):
        edges = scratch.hold(_small_star(_large_star(edges)))
    return edges.toDF("id", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every node's larger neighbours to the minimum id in its neighbourhood."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        F.col("neighbour") > F.col("node")
    )
    return (
        larger_neighbours.select("neighbour", F.least("node", "smallest"))
        .toDF("node", "neighbour")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the minimum id among them."""
    source_node = F.when(
        F.col("neighbour") == F.col("smallest"), F.col("node")
    ).otherwise(F.col("neighbour"))
    return (
        _with_min_neighbour(edges)
        .select(source_node, "smallest")
        .toDF("node", "neighbour")
        .distinct()
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_totals(
        edges, ["node"], "neighbour", F.min("neighbour").alias("smallest")
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one edge."""
    not_converged = (F.min("neighbour") < F.col("node")) & (F.count("*") > 1)
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
