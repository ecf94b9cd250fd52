"""How old each connection's data is: time since its last successful sync, and what happened since.

Failures after the last success depend on order, but need no window over a pipeline's jobs. The successes
are reduced to one row per connection first, which is stored, so Spark knows its size and broadcasts it where it is
small. Then failures later than that row are counted, again with partial aggregation in every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncscope.functions.columns import display_name, event_time, is_live, is_sync_job, ts_lit
from syncscope.operators.jobs import DEFAULT_AS_OF
from syncscope.plans.storage import stored
from syncscope.sources.tables import read_table


def data_freshness(spark: SparkSession, connections: DataFrame, jobs: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per live connection: its last success by ``as_of``, its age, the mean gap between successes and the failures since."""
    outcome = F.lower("status")
    runs = jobs.where(is_sync_job("scope", "config_type") & outcome.isin("succeeded", "failed") & (event_time() <= ts_lit(as_of))) \
               .select("config_id", (outcome == "failed").alias("failed"), event_time().alias("at"))
    successes = runs.where("not failed").groupBy("config_id").agg(
        F.max("at").alias("last"), F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    live = connections.where(is_live("tombstone")).select("id", display_name("name", "id").alias("connection_name"))
    known = stored(spark, live.join(successes, F.col("id") == F.col("config_id"), "left").drop("config_id"), "last-successes")
    since = runs.where("failed").join(known.select("id", "last"), F.col("config_id") == F.col("id")) \
                .where(F.col("last").isNull() | (F.col("at") > F.col("last"))).groupBy("id").agg(F.count(F.lit(1)).alias("failures"))

    def seconds(later, earlier):
        return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1e6)

    return known.join(since, "id", "left").select(
        F.col("id").alias("connection_id"), "connection_name", F.col("last").alias("last_success_at"),
        seconds(ts_lit(as_of), F.col("last")).alias("age_seconds"),
        F.when(F.col("n") > 1, seconds(F.col("last"), F.col("first")) / (F.col("n") - 1)).alias("mean_gap_seconds"),
        F.coalesce("failures", F.lit(0)).alias("failures_since"))


def data_freshness_job(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return data_freshness(spark, read_table(spark, source_dir, "connections", ("id", "name", "tombstone")),
                          read_table(spark, source_dir, "jobs", ("config_id", "scope", "config_type", "status", "created_at", "updated_at")), as_of)
