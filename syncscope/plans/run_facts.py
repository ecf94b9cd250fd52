"""The table of sync runs for analysts: times, volumes, and the names and status that held when a run was created.

Names and statuses of a connection and of its two endpoints change rarely, runs come all the time. So the
three histories are merged into one timeline per connection first, and the runs meet it in a single join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncscope.functions.columns import actor_display_name, display_name, is_sync_job, normalize_status, utc_date
from syncscope.functions.stats import output_is_valid, with_stats
from syncscope.plans.storage import CommittedTable, stored, work_dir
from syncscope.sources.tables import read_table

FACT_COLUMNS = ("job_id", "connection_id", "created_at", "attempts", "wait_seconds", "work_seconds", "failed_seconds", "records_committed",
                "bytes_committed", "connection_name", "connection_status", "source_name", "destination_name")
ROLES = ("connection", "source", "destination")


def connection_timeline(changes: DataFrame, connections: DataFrame) -> DataFrame:
    """Per connection id and period, the states of the connection, its source and its destination.

    A state is a struct of name and status, NULL before the item's first change. Of an item's changes at one moment the one
    with the largest change_id counts. Changes of an id without a connections row form a timeline too.
    """
    states = changes.groupBy("entity", "entity_id", "changed_at").agg(F.max_by(F.struct("name", "status"), "change_id").alias("state"))
    own = states.where("entity = 'connection'").select(F.col("entity_id").alias("id"), "changed_at", F.lit("connection").alias("role"), "state")
    ends = connections.select("id", F.explode(F.create_map(F.lit("source"), "source_id", F.lit("destination"), "destination_id")).alias("role", "entity_id"))
    of_ends = states.where("entity = 'actor'").join(ends, "entity_id").select("id", "changed_at", "role", "state")
    moments = own.unionByName(of_ends).groupBy("id", "changed_at").agg(
        *[F.max(F.when(F.col("role") == role, F.col("state"))).alias(role) for role in ROLES])
    in_time = Window.partitionBy("id").orderBy("changed_at")
    return moments.select("id", F.col("changed_at").alias("valid_from"), F.lead("changed_at").over(in_time).alias("valid_to"),
                          *[F.last(role, ignorenulls=True).over(in_time).alias(role) for role in ROLES])


def _seconds(micros):
    return micros / F.lit(1e6)


def attempt_totals(attempts: DataFrame) -> DataFrame:
    """Per job: its distinct attempts, the first start, time worked and failed, and the volumes of valid outputs.

    Outputs are parsed before the shuffle. Rows are partitioned once, by job, for both dropping repeats and summing up.
    """
    took = F.greatest(F.coalesce(F.unix_micros("updated_at") - F.unix_micros("created_at"), F.lit(0)), F.lit(0))
    volumes = [F.when(output_is_valid(), F.col(c)).alias(c) for c in ("records_committed", "bytes_committed")]
    rows = with_stats(attempts).select("job_id", "id", "created_at", took.alias("took"), (F.lower("status") == "failed").alias("failed"), *volumes)
    return rows.repartition("job_id").dropDuplicates(["job_id", "id"]).groupBy("job_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.min("created_at").alias("first_start"), F.sum("took").alias("work"),
        F.sum(F.when(F.col("failed"), F.col("took"))).alias("failed"), F.sum("records_committed").alias("records_committed"),
        F.sum("bytes_committed").alias("bytes_committed"))


def sync_run_facts(spark: SparkSession, jobs: DataFrame, attempts: DataFrame, connections: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per sync job, with or without attempts.

    Times are never negative and 0 where unknown; only the wait of a job without attempts is NULL. Without a known
    name a connection is called by its id and an endpoint ``unknown``.
    """
    runs = jobs.where(is_sync_job("scope", "config_type")).select(F.col("id").alias("job_id"), "config_id", F.col("created_at").alias("created"))
    totals = runs.join(attempt_totals(attempts), "job_id", "left")
    timeline = stored(spark, connection_timeline(changes, connections), "timeline")  # so that its size is known
    held = (F.col("config_id") == F.col("id")) & (F.col("created") >= F.col("valid_from")) \
        & (F.col("valid_to").isNull() | (F.col("created") < F.col("valid_to")))
    wait = F.greatest(F.unix_micros("first_start") - F.unix_micros("created"), F.lit(0))
    return totals.join(timeline, held, "left").select(
        "job_id", F.col("config_id").alias("connection_id"), F.col("created").alias("created_at"), F.coalesce("attempts", F.lit(0)).alias("attempts"),
        F.when(F.col("first_start").isNotNull(), _seconds(wait)).alias("wait_seconds"),
        *[F.coalesce(_seconds(F.col(c)), F.lit(0.0)).alias(f"{c}_seconds") for c in ("work", "failed")],
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("records_committed", "bytes_committed")],
        display_name("connection.name", "config_id").alias("connection_name"), normalize_status("connection.status").alias("connection_status"),
        *[actor_display_name(f"{role}.name").alias(f"{role}_name") for role in ("source", "destination")])


def write_run_facts(spark: SparkSession, facts: DataFrame, path: str) -> DataFrame:
    """Replace the table under ``path``, partitioned by UTC day of creation, and read it back.

    Readers see the old table until the new one is complete. Rows are gathered by day, large days in several files.
    """
    table = CommittedTable(path, "replace")
    last = table.last_batch(spark)
    by_day = facts.withColumn("day", utc_date("created_at")).hint("rebalance", "day")
    table.write(spark, by_day, 0 if last is None else last + 1, partition_by=["day"])
    return table.read(spark).select(*FACT_COLUMNS)


def sync_run_facts_job(spark: SparkSession, source_dir: str, table_dir: str | None = None) -> DataFrame:
    facts = sync_run_facts(
        spark, read_table(spark, source_dir, "jobs", ("id", "config_id", "scope", "config_type", "created_at")),
        read_table(spark, source_dir, "attempts", ("id", "job_id", "status", "created_at", "updated_at", "output")),
        read_table(spark, source_dir, "connections", ("id", "source_id", "destination_id")), read_table(spark, source_dir, "metadata_changes"))
    return write_run_facts(spark, facts, table_dir or work_dir(spark, "run-facts"))
