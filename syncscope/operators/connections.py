"""Connection inventory: live pipelines, their endpoints and readable names.

``connections`` and ``actors`` are dimension tables: one row per pipeline and per
endpoint. Lookups are left joins, since links may dangle. No join carries a broadcast
hint: Spark broadcasts a side only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` (checked again at run time by adaptive
execution) and shuffles both sides otherwise, so the plan stays valid however large
the endpoint table grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncscope.functions.columns import actor_display_name, display_name, is_live, normalize_status
from syncscope.plans.ordering import number_rows
from syncscope.sources.tables import read_table


def live_connections(connections: DataFrame) -> DataFrame:
    """Drop soft-deleted connections: keep rows whose tombstone is false or NULL."""
    return connections.where(is_live("tombstone"))


def _actor_lookup(actors: DataFrame, role: str) -> DataFrame:
    return actors.select(F.col("id").alias(f"{role}_actor_id"), F.col("name").alias(f"{role}_actor_name"),
                         F.lit(True).alias(f"{role}_found"))


def connection_endpoints(connections: DataFrame, actors: DataFrame) -> DataFrame:
    """Each connection with the raw names of its source and destination actor.

    Tombstoned connections stay; ids match exactly; a missing actor gives NULL names and
    ``*_found = false``. Actor ids are unique, so each lookup keeps one row per connection.
    """
    actors = actors.select("id", "name")
    src, dst = _actor_lookup(actors, "source"), _actor_lookup(actors, "destination")
    joined = (connections
              .join(src, connections["source_id"] == src["source_actor_id"], "left")
              .join(dst, connections["destination_id"] == dst["destination_actor_id"], "left"))
    return joined.select(
        F.col("id").alias("connection_id"),
        "source_id",
        F.col("source_actor_name").alias("source_name"),
        F.coalesce(F.col("source_found"), F.lit(False)).alias("source_found"),
        "destination_id",
        F.col("destination_actor_name").alias("destination_name"),
        F.coalesce(F.col("destination_found"), F.lit(False)).alias("destination_found"),
    )


def with_endpoint_names(df: DataFrame, actors: DataFrame, source_id: str = "source_id",
                        destination_id: str = "destination_id") -> DataFrame:
    """Add display names ``source_name`` and ``destination_name`` ('unknown' when missing)."""
    actors = actors.select("id", "name")
    src = actors.select(F.col("id").alias("__src_id"), F.col("name").alias("__src_name"))
    dst = actors.select(F.col("id").alias("__dst_id"), F.col("name").alias("__dst_name"))
    out = (df.join(src, df[source_id] == src["__src_id"], "left")
             .join(dst, df[destination_id] == dst["__dst_id"], "left"))
    return (out.withColumn("source_name", actor_display_name("__src_name"))
               .withColumn("destination_name", actor_display_name("__dst_name"))
               .drop("__src_id", "__src_name", "__dst_id", "__dst_name"))


def connection_inventory(connections: DataFrame, actors: DataFrame) -> DataFrame:
    """Every live connection with readable names and its normalised status.

    connection_name falls back to the id when NULL or empty; endpoint names fall back to
    'unknown'; status is lower-cased with NULL as 'unknown'. Names are never trimmed.
    """
    live = live_connections(connections.select("id", "name", "source_id", "destination_id", "status",
                                               "tombstone"))
    named = with_endpoint_names(live, actors)
    return named.select(
        F.col("id").alias("connection_id"),
        display_name("name", "id").alias("connection_name"),
        "source_name",
        "destination_name",
        normalize_status("status").alias("status"),
    )


def ordered_inventory(connections: DataFrame, actors: DataFrame) -> DataFrame:
    """The inventory in published order, numbered by ``pos`` from 1.

    Order is by the raw connection name (binary, empty first, NULL last), then by id. The
    numbering uses a distributed sort, not a single-partition window.
    """
    live = live_connections(connections.select("id", "name", "source_id", "destination_id", "status",
                                               "tombstone"))
    named = with_endpoint_names(live, actors).select(
        "name", "id",
        display_name("name", "id").alias("connection_name"),
        "source_name", "destination_name",
        normalize_status("status").alias("status"),
    )
    numbered = number_rows(named, [F.col("name").asc_nulls_last(), F.col("id").asc()], "pos")
    return numbered.select("pos", F.col("id").alias("connection_id"), "connection_name", "source_name",
                           "destination_name", "status")


def connections_by_status(connections: DataFrame) -> DataFrame:
    """Number of live connections per normalised status."""
    live = live_connections(connections.select("status", "tombstone"))
    return (live.groupBy(normalize_status("status").alias("status"))
                .agg(F.count(F.lit(1)).alias("connections")))


def dangling_actor_refs(connections: DataFrame, actors: DataFrame) -> DataFrame:
    """Connections whose non-NULL source or destination id matches no actor id exactly."""
    ids = actors.select(F.col("id").alias("actor_id"))
    refs = connections.select(
        F.col("id").alias("connection_id"), "tombstone",
        F.explode(F.array(
            F.struct(F.lit("source").alias("role"), F.col("source_id").alias("actor_id")),
            F.struct(F.lit("destination").alias("role"), F.col("destination_id").alias("actor_id")),
        )).alias("ref"),
    ).select("connection_id", "tombstone", "ref.role", "ref.actor_id").where(F.col("actor_id").isNotNull())
    missing = refs.join(ids, "actor_id", "left_anti")
    return missing.select("connection_id", "role", "actor_id", "tombstone")


def live_connections_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live connections from the stored connections table."""
    return live_connections(read_table(spark, source_dir, "connections"))


def connection_endpoints_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return connection_endpoints(read_table(spark, source_dir, "connections"),
                                read_table(spark, source_dir, "actors"))


def connection_inventory_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return connection_inventory(read_table(spark, source_dir, "connections"),
                                read_table(spark, source_dir, "actors"))


def ordered_inventory_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ordered_inventory(read_table(spark, source_dir, "connections"),
                             read_table(spark, source_dir, "actors"))


def connections_by_status_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return connections_by_status(read_table(spark, source_dir, "connections"))


def dangling_actor_refs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dangling_actor_refs(read_table(spark, source_dir, "connections"),
                               read_table(spark, source_dir, "actors"))
