"""Root resolution for chains of parent-child records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct

from tiepoint.operators.joins import lookup
from tiepoint.sources.scratch import checkpoint


def resolve_chain_roots(nodes: DataFrame) -> DataFrame:
    """Find the root of each ``node`` that has a ``parent``. Nodes must be unique.

    Adds ``end`` (the ID of the first ancestor without a parent), ``end_exists`` (whether that ID is in ``nodes``)
    and ``depth`` (the number of edges to it). All three are null for nodes that are in or lead into a cycle.

    Only distinct parents are traversed, so a node with millions of children is resolved once. Pointer jumping
    doubles the distance covered per iteration, so a chain of n edges takes log2(n) iterations. An acyclic chain has
    a node at every depth, so each iteration resolves at least one of its nodes until all are resolved. If an
    iteration resolves none, the remaining nodes are in or lead into cycles.
    """
    nodes = checkpoint(nodes)
    edges = nodes.filter(isnotnull("parent"))
    parents = edges.select(col("parent").alias("node")).distinct()
    initial_path = struct(
        coalesce("parent", "node").alias("end"),
        isnotnull("is_node").alias("end_exists"),
        isnotnull("parent").cast("bigint").alias("depth"),
        isnull("parent").alias("arrived"),
    )
    parent_nodes = parents.join(nodes.withColumn("is_node", lit(True)), "node", "left")
    paths = checkpoint(parent_nodes.select("node", initial_path.alias("trail")))

    prev_unresolved_count = None
    while (unresolved_count := paths.filter("NOT trail.arrived").count()) not in (
        0,
        prev_unresolved_count,
    ):
        paths = checkpoint(_jump_pointers(paths))
        prev_unresolved_count = unresolved_count

    resolved = paths.filter("trail.arrived").withColumnRenamed("node", "parent")
    return lookup(edges, resolved, ["parent"]).select(
        "node",
        "parent",
        "trail.end",
        "trail.end_exists",
        (col("trail.depth") + 1).alias("depth"),
    )


def _jump_pointers(paths: DataFrame) -> DataFrame:
    unresolved = paths.filter("NOT trail.arrived").withColumn(
        "reached", col("trail.end")
    )
    next_paths = paths.select(
        col("node").alias("reached"), col("trail").alias("onward")
    )
    merged_path = col("onward").withField(
        "depth", col("trail.depth") + col("onward.depth")
    )
    extended = lookup(unresolved, next_paths, ["reached"], "inner").select(
        "node", merged_path.alias("trail")
    )
    return paths.filter("trail.arrived").unionByName(extended).hint("rebalance")
