"""Connected endpoints: which actors share a failure domain through live connections.

Connected components by minimum-label propagation with pointer jumping: every round each
id takes the smallest label among itself and its neighbours, then jumps to its label's
label. Each round is a join and an aggregate over the edge list (no group is collected
into one task) and is stored under ``spark.checkpoint.dir`` and read back, so that plans and
their size estimates stay small and a lost executor repeats one round at most. The loop ends
when a round changes no label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncscope.functions.columns import is_live
from syncscope.plans.storage import stored
from syncscope.sources.tables import read_table


def live_edges(connections: DataFrame) -> DataFrame:
    """Edges between source and destination ids of live connections."""
    return connections.where(is_live("tombstone") & F.col("source_id").isNotNull() & F.col("destination_id").isNotNull()) \
                      .select(F.col("source_id").alias("a"), F.col("destination_id").alias("b")).distinct()


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, component) for every id that ends an edge (a, b), in either direction.

    component is the smallest id of the node's component. An id whose only edges lead to
    itself is a component of its own.
    """
    both = stored(spark, edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(),
                  "component-edges")
    labels = stored(spark, both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                               .select("node", F.least("node", "near").alias("label")), "component-labels")
    while True:
        near = both.join(labels.select(F.col("node").alias("b"), "label"), "b").groupBy(F.col("a").alias("node")) \
                   .agg(F.min("label").alias("near"))
        stepped = labels.join(near, "node").select("node", "label", F.least("label", "near").alias("step"))
        jump = labels.select(F.col("node").alias("step"), F.col("label").alias("jump"))
        jumped = stored(spark, stepped.join(jump, "step").select(
            "node", F.least("step", "jump").alias("label"), (F.least("step", "jump") != F.col("label")).alias("changed")), "component-labels")
        labels = jumped.select("node", "label")
        if jumped.where("changed").isEmpty():
            return labels.select("node", F.col("label").alias("component"))


def actor_components(spark: SparkSession, connections: DataFrame) -> DataFrame:
    """Every id that ends an edge, its component (smallest id) and the component's size."""
    comp = connected_components(spark, live_edges(connections))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(F.col("node").alias("actor_id"), "component",
                                                F.col("component_size").cast("bigint"))


def actor_components_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return actor_components(spark, read_table(spark, source_dir, "connections",
                                              ("id", "source_id", "destination_id", "tombstone")))
