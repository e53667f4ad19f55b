"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Both steps preserve
connectivity and never increase the edge count, and long chains converge in roughly logarithmically many iterations.
Edges are always directed from a ``node`` to a smaller ``parent``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.groups import with_group_totals
from starwright.sources.snapshot import Scratch, Snapshot


def connected_components(df: DataFrame, scope: Scratch | None = None) -> DataFrame:
    """Map each connected ``node`` to its ``parent``, the smallest node in its component.

    ``df`` is an edge list with two node ID columns. Root nodes get no row of their own. Each iteration is
    written to shared storage, which truncates lineage and limits recomputation after executor loss to one iteration.
    """
    edges_df = df.dropna().select(
        F.greatest(*df.columns).alias("node"), F.least(*df.columns).alias("parent")
    )
    snapshot = Snapshot(_drop_self_loops(edges_df))
    while not _is_star_forest(snapshot.read()):
        with snapshot as previous_df:
            snapshot = Snapshot(_small_star(_large_star(previous_df)))
    return (scope or Scratch()).adopt(snapshot)


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    neighbours_df = edges_df.select("node", F.col("parent").alias("neighbour")).union(
        edges_df.select("parent", "node")
    )
    min_endpoint = F.least("node", "neighbour")
    with_min_df = with_group_totals(
        neighbours_df, ["node"], ["neighbour"], smallest=(F.min, min_endpoint)
    )
    children_df = with_min_df.filter(F.col("neighbour") > F.col("node"))
    return children_df.select(
        F.col("neighbour").alias("node"), F.col("smallest").alias("parent")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its other parents to its smallest parent."""
    with_min_df = with_group_totals(
        edges_df, ["node"], ["parent"], smallest=(F.min, "parent")
    )
    source_node = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return _drop_self_loops(
        with_min_df.select(source_node.alias("node"), F.col("smallest").alias("parent"))
    )


def _drop_self_loops(edges_df: DataFrame) -> DataFrame:
    return edges_df.filter(F.col("node") != F.col("parent")).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a parent has degree one."""
    endpoints_df = edges_df.unpivot([], ["node", "parent"], "role", "id")
    has_parent = F.bool_or(F.col("role") == "node")
    degrees_df = endpoints_df.groupBy("id").agg(
        has_parent.alias("has_parent"), F.count("*").alias("edges")
    )
    return degrees_df.filter(F.col("has_parent") & (F.col("edges") > 1)).isEmpty()
