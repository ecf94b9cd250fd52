"""When a source or destination was down: stretches in which every sync through it failed.

A failed run belongs to the stretch that follows the last success of its endpoint. Finding that success
needs order, but one endpoint may own a third of all runs, so its runs are never sorted in one task: they are
sorted within each hour, and the last success before and the first one after an hour come from a table with one
row per endpoint and hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncscope.functions.columns import actor_display_name, event_time, is_sync_job
from syncscope.plans.storage import stored
from syncscope.sources.tables import read_table

HOUR = 3_600_000_000


def endpoint_runs(jobs: DataFrame, connections: DataFrame, actors: DataFrame) -> DataFrame:
    """Every finished sync run once for each existing endpoint of its connection, deleted or not."""
    ends = connections.select(F.col("id").alias("config_id"),
                              F.explode(F.array_distinct(F.array("source_id", "destination_id"))).alias("actor_id"))
    ends = ends.join(actors.select(F.col("id").alias("actor_id"), actor_display_name("name").alias("actor_name")), "actor_id")
    outcome = F.lower("status")
    runs = jobs.where(is_sync_job("scope", "config_type") & outcome.isin("failed", "succeeded")).select(
        "config_id", (outcome == "failed").alias("failed"), F.struct(event_time().alias("at"), F.col("id").alias("job_id")).alias("run"))
    return runs.join(ends, "config_id").withColumn("hour", F.floor(F.unix_micros("run.at") / F.lit(HOUR)))


def _with_nearest_successes(runs: DataFrame) -> DataFrame:
    """Failed runs with their endpoint's last success before them and first success after them.

    What comes after is found in falling order, because a frame up to the end would be read anew for every row.
    """
    def earlier_rows(order: Column, *keys: str):
        return Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)

    success = F.when(~F.col("failed"), F.col("run"))
    hours = runs.groupBy("actor_id", "hour").agg(F.min(success).alias("first"), F.max(success).alias("last"))
    around = hours.select("actor_id", "hour", F.max("last").over(earlier_rows(F.asc("hour"), "actor_id")).alias("earlier"),
                          F.min("first").over(earlier_rows(F.desc("hour"), "actor_id")).alias("later"))
    near = runs.withColumn("before", F.max(success).over(earlier_rows(F.asc("run"), "actor_id", "hour"))) \
               .withColumn("after", F.min(success).over(earlier_rows(F.desc("run"), "actor_id", "hour"))).where("failed")
    return near.join(around, ["actor_id", "hour"]).withColumn("before", F.coalesce("before", "earlier")) \
               .withColumn("after", F.coalesce("after", "later"))


def endpoint_outages(spark: SparkSession, jobs: DataFrame, connections: DataFrame, actors: DataFrame,
                     min_connections: int = 2) -> DataFrame:
    """One row per unbroken stretch of failures of an endpoint that hit at least ``min_connections`` connections.

    Runs are ordered by their last update (else creation), then job id. A stretch on fewer connections
    rather points at a broken connection. ``recovered_at`` is NULL while no later run succeeded.
    """
    runs = stored(spark, endpoint_runs(jobs, connections, actors), "endpoint-runs")
    per_connection = _with_nearest_successes(runs).groupBy("actor_id", "actor_name", "before", "after", "config_id").agg(
        F.min("run").alias("first"), F.max("run.at").alias("last"), F.count(F.lit(1)).alias("n"))
    stretches = per_connection.groupBy("actor_id", "actor_name", "before", "after").agg(
        F.min("first").alias("first"), F.max("last").alias("last_failed_at"), F.sum("n").alias("failures"),
        F.count(F.lit(1)).alias("connections"))
    return stretches.where(F.col("connections") >= min_connections).select(
        "actor_id", F.col("first.job_id").alias("first_job_id"), "actor_name", F.col("first.at").alias("started_at"),
        "last_failed_at", F.col("after.at").alias("recovered_at"), "failures", "connections")


def endpoint_outages_job(spark: SparkSession, source_dir: str, min_connections: int = 2) -> DataFrame:
    return endpoint_outages(spark, read_table(spark, source_dir, "jobs", ("id", "config_id", "scope", "config_type", "status", "created_at", "updated_at")),
                            read_table(spark, source_dir, "connections", ("id", "source_id", "destination_id")),
                            read_table(spark, source_dir, "actors", ("id", "name")), min_connections)
