"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
The number of iterations grows with the logarithm of a component's size, not with its
diameter, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.operators.joins import merge_join
from examlake.sources.scratch import Workspace, materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each connected ``node`` with its ``root``, the minimum node of its component.

    ``input_edges`` has two columns of the same orderable type. Direction, duplicate edges and
    self-loops are ignored. Neighbours are only aggregated to their minimum and joined back with
    salting, so no single task receives all the neighbours of a high-degree node.
    """
    src_col, dst_col = input_edges.columns
    edges = input_edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    with Workspace(input_edges.sparkSession) as workspace:
        edges = workspace.keep(edges.filter(F.col("high") != F.col("low")).distinct())
        while not _is_star_forest(edges):
            edges = workspace.keep(_small_star(workspace.keep(_large_star(edges))))
        roots_df = edges.select("low", "low").distinct()
        return materialize(edges.union(roots_df).toDF("node", "root"))


def _min_neighbours(edges: DataFrame, end: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(end, "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = merge_join(edges, _min_neighbours(edges, "low"), ["low"], how="left")
    return joined_df.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined_df = merge_join(edges, _min_neighbours(edges, "high"), ["high"])
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined_df.select(
        new_high.alias("high"), F.col("least").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node is a root (only incoming edges) or a leaf (one edge, outgoing)."""
    endpoints_df = edges.unpivot([], ["high", "low"], "end", "node")
    degrees_df = endpoints_df.groupBy("node").agg(
        F.bool_or(F.col("end") == "high").alias("points"), F.count("*").alias("edges")
    )
    return degrees_df.filter(F.col("points") & (F.col("edges") > 1)).isEmpty()
