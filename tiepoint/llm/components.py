"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, when

from tiepoint.llm.stages import StageCheckpointer
from tiepoint.operators.joins import lookup


def find_connected_components(
    edges: DataFrame, checkpointer: StageCheckpointer
) -> DataFrame:
    """Find the connected components of a graph given as (``node``, ``other``) edges.

    Returns each non-root ``node`` with its ``root``, the smallest node in its component. Neighbours are only
    aggregated to their minimum and never collected, so high-degree nodes are safe.
    """
    directed_edges = edges.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("root")
    )
    current_edges = checkpointer.hold(directed_edges.filter("node != root").distinct())
    while not _is_star_forest(current_edges):
        current_edges = checkpointer.hold(_small_star(_large_star(current_edges)))
    return current_edges


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    return lookup(edges, min_neighbours, ["root"]).select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    relinked_node = when(col("root") == col("least"), col("node")).otherwise(
        col("root")
    )
    edges_with_min = lookup(edges, _get_min_neighbours(edges), ["node"], "inner")
    return edges_with_min.select(
        relinked_node.alias("node"), col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, is_leaf)")
    return (
        endpoints.groupBy("node")
        .agg(expr("any(is_leaf) AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )
