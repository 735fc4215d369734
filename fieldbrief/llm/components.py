"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbrief.llm.frames import aggregate_for_skew_join
from fieldbrief.sources.store import materialized


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``(id, root)`` for every non-root node, where ``root`` is its component's minimum id.

    ``pairs`` is an edge list with two columns of node ids. The number of iterations is logarithmic
    in the size of the largest component. Each iteration is materialized to shared storage, and none
    collects a node's adjacency list.
    """
    endpoints = pairs.toDF("one", "other").filter(F.col("one") != F.col("other"))
    edges = endpoints.select(
        F.greatest(*endpoints.columns).alias("id"),
        F.least(*endpoints.columns).alias("root"),
    )
    edges = materialized(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialized(_small_star(_large_star(edges)).distinct())
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("id", "root")
    joined = edges.join(min_neighbours, "root", "left")
    return joined.select("id", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    node = F.when(F.col("root") == F.col("lowest"), F.col("id")).otherwise(
        F.col("root")
    )
    joined = edges.join(_find_min_neighbours(edges), "id")
    return joined.select(node.alias("id"), F.col("lowest").alias("root"))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(edges, "id", F.min("root").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or has exactly one edge, pointing to a root."""
    roles_by_node = edges.unpivot([], ["id", "root"], "role", "node").groupBy("node")
    is_root = F.col("role") == "root"
    role_counts = roles_by_node.agg(
        (F.count_if(~is_root) + F.max(is_root.cast("int"))).alias("duties")
    )
    return role_counts.filter(F.col("duties") > 1).count() == 0
