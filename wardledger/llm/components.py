"""Connected components for graphs that already consist of many small star subgraphs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from wardledger.llm.tasks import task_count
from wardledger.operators.joins import lookup
from wardledger.sources.folders import RollingCheckpoint, stage

EDGES_PER_TASK = 2_000_000


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for each non-root node of ``(node, node)`` edges.

    A component's root is its lowest node. Edges are directed to their lower endpoint, and a node's
    lowest target is its parent. Each iteration shortcuts the parent edge to the grandparent and
    moves all other edges to their endpoints' parents (Liu and Tarjan, 2019). Star graphs converge
    in one iteration and long chains in O(log n); the edge count never increases.
    """
    spark = edges.sparkSession
    edges = stage(edges.toDF("node", "lower"), "component-links")
    num_partitions = task_count(spark, edges.count(), EDGES_PER_TASK)
    parents_checkpoint = RollingCheckpoint(spark, "component-parents")
    edges_checkpoint = RollingCheckpoint(spark, "component-arcs")
    directed_edges = _to_directed_edges(edges.withColumn("has_moved", lit(True)))
    while True:
        parents = directed_edges.groupBy("node").agg(F.min("lower").alias("parent"))
        parents = parents_checkpoint.advance(parents.coalesce(num_partitions))
        with_lower_parent = lookup(
            directed_edges, parents.toDF("lower", "lower_parent"), "lower", "left"
        )
        updated_edges = lookup(with_lower_parent, parents, "node").selectExpr(
            "if(lower = parent, node, parent) AS node",
            "coalesce(lower_parent, lower) AS lower",
            "lower != parent OR lower_parent IS NOT NULL AS has_moved",
        )
        distinct_edges = (
            _to_directed_edges(updated_edges)
            .groupBy("node", "lower")
            .agg(F.max("has_moved").alias("has_moved"))
        )
        directed_edges = edges_checkpoint.advance(
            distinct_edges.coalesce(num_partitions)
        )
        if not directed_edges.filter("has_moved").count():
            return parents.toDF("doc_id", "component_id")


def _to_directed_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("node != lower").selectExpr(
        "greatest(node, lower) AS node", "least(node, lower) AS lower", "has_moved"
    )
