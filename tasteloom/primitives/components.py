"""Connected components by alternating star contraction (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from tasteloom.primitives.joins import lookup_join
from tasteloom.session import scratch_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce `node, parent` edges to a single edge from each node to the smallest node in its component.

    The smallest node has no row of its own. Each iteration roughly halves the longest path. High-degree nodes need
    only a partial aggregation and a splittable join; their adjacency lists are never collected.
    """
    oriented = edges.select(
        greatest("node", "parent").alias("node"),
        least("node", "parent").alias("parent"),
    )
    edges = scratch_table(oriented.filter("node != parent").distinct())
    while not _is_star_forest(edges):
        edges = scratch_table(_link_to_min_parent(_skip_to_grandparents(edges)))
    return edges


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _skip_to_grandparents(edges: DataFrame) -> DataFrame:
    with_grandparent = lookup_join(
        edges, _get_min_parents(edges).withColumnRenamed("node", "parent"), "parent"
    )
    return with_grandparent.select(
        "node", coalesce("smallest", "parent").alias("parent")
    )


def _link_to_min_parent(edges: DataFrame) -> DataFrame:
    """Link each node, and all its other parents, to its smallest parent."""
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    with_min_parent = lookup_join(edges, _get_min_parents(edges), "node")
    return with_min_parent.select(
        child.alias("node"), col("smallest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("node", "true AS is_child").union(
        edges.selectExpr("parent", "false")
    )
    node_stats = endpoints.groupBy("node").agg(
        bool_or("is_child").alias("is_child"), count("*").alias("n_links")
    )
    return node_stats.filter("is_child AND n_links > 1").isEmpty()
