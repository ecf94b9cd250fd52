"""Samples for the time before the exporter ran: the data gauges at every past tick.

Names, statuses and deletions are those of the tick, looked up in the versions of connections and
actors. A version holds for a range of ticks that follows from its validity period, so the lookup is an
explosion over few ticks and joins on equal keys. The samples go to a history partitioned by UTC day. A run
computes only the days on which a tick is still missing and replaces these days as a whole, so a run that
was cut off can be repeated.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncscope.functions.columns import (
    actor_display_name, display_name, is_live, normalize_status, ts_lit, utc_date, utc_instant,
)
from syncscope.functions.names import GLOBAL_SUFFIXES, metric_name
from syncscope.functions.series import LABELS_MAP
from syncscope.operators.gauges import labelled_gauges
from syncscope.operators.jobs import HISTORY_COUNTS, job_count_history
from syncscope.operators.last_sync import last_sync_history, read_metadata
from syncscope.plans.storage import stored, work_dir
from syncscope.plans.versions import item_versions
from syncscope.sources.tables import read_table

SAMPLE_SCHEMA = "ts timestamp, series string, metric string, labels map<string,string>, value double"


def _seconds(step) -> int:
    return int(step.total_seconds()) if isinstance(step, timedelta) else int(step)


def states_at_ticks(versions: DataFrame, start, end, step) -> DataFrame:
    """(tick, entity, entity_id, name, status, tombstone) for every tick at which an item exists."""
    low, width = int(utc_instant(start).timestamp()) * 1_000_000, _seconds(step) * 1_000_000
    last = (int(utc_instant(end).timestamp()) * 1_000_000 - low) // width

    def first_tick(moment: Column) -> Column:  # the first at or after it
        return F.ceil((F.unix_micros(moment) - low) / F.lit(width))

    begin = F.greatest(first_tick(F.col("valid_from")), F.lit(0))
    until = F.least(F.coalesce(first_tick(F.col("valid_to")) - 1, F.lit(last)), F.lit(last))
    held = versions.withColumn("begin", begin).withColumn("until", until).where("begin <= until")
    return held.select(F.explode(F.sequence("begin", "until")).alias("k"), "entity", "entity_id", "name", "status", "tombstone") \
               .select(F.timestamp_micros(F.col("k") * width + low).alias("tick"), "entity", "entity_id", "name", "status", "tombstone")


def inventory_at_ticks(states: DataFrame, connections: DataFrame) -> DataFrame:
    """The live connections of every tick, with the names and the status of that time."""
    of = states.where("entity = 'connection'").where(is_live("tombstone")).select("tick", F.col("entity_id").alias("id"), "name", "status")
    out = of.join(connections.select("id", "source_id", "destination_id"), "id")
    actors = states.where("entity = 'actor'")
    for role in ("source", "destination"):
        named = actors.select("tick", F.col("entity_id").alias(f"{role}_id"), F.col("name").alias(f"{role}_raw"))
        out = out.join(named, ["tick", f"{role}_id"], "left")
    return out.select("tick", F.col("id").alias("connection_id"), display_name("name", "id").alias("connection_name"),
                      actor_display_name("source_raw").alias("source_name"),
                      actor_display_name("destination_raw").alias("destination_name"), normalize_status("status").alias("status"))


def backfilled_samples(spark: SparkSession, jobs: DataFrame, attempts: DataFrame, connections: DataFrame, actors: DataFrame,
                       changes: DataFrame, start, end, step=86400, prefix: str | None = None) -> DataFrame:
    """The samples of every tick ``start + k * step``, none after ``end``: all data gauges but running_jobs, whose past is unknown."""
    seconds = _seconds(step)
    counts = job_count_history(spark, jobs, start, end, math.gcd(seconds, 3600)).where(
        (F.unix_micros("tick") - F.unix_micros(ts_lit(start))) % (seconds * 1_000_000) == 0)
    named = F.array(*[F.struct(F.lit(metric_name(prefix, suffix)).alias("m"), F.col(c).cast("double").alias("v"))
                      for suffix, c in zip(GLOBAL_SUFFIXES[1:], HISTORY_COUNTS)])
    totals = counts.select("tick", F.explode(named).alias("s")).select(
        "tick", F.col("s.m").alias("series"), F.col("s.m").alias("metric"), F.create_map().cast(LABELS_MAP).alias("labels"), F.col("s.v").alias("value"))
    inventory = inventory_at_ticks(states_at_ticks(item_versions(changes), start, end, seconds), connections)
    syncs = last_sync_history(spark, jobs, attempts, connections, actors, start, end, seconds)
    return totals.unionByName(labelled_gauges(inventory, syncs, prefix, ("tick",))).withColumnRenamed("tick", "ts")


def _history(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(f"{SAMPLE_SCHEMA}, day date").parquet(path)
    except AnalysisException:
        return None


def backfill_metrics(spark: SparkSession, tables_dir: str, history_dir: str, start, end, step=86400, prefix: str | None = "elt") -> int:
    """Add the samples of all ticks that the history lacks; returns the number of days written. One history holds one prefix."""
    t0, seconds = utc_instant(start), _seconds(step)
    ticks = [t0 + timedelta(seconds=k * seconds) for k in range(int((utc_instant(end) - t0).total_seconds()) // seconds + 1)]
    history = _history(spark, history_dir)
    held = set() if history is None else {r.us for r in history.select(F.unix_micros("ts").alias("us")).distinct().collect()}
    missing = sorted({t.date() for t in ticks if round(t.timestamp() * 1_000_000) not in held})
    if not missing:
        return 0
    # Whole days between the first and the last missing tick, on the same grid.
    todo = [t for t in ticks if missing[0] <= t.date() <= missing[-1]]
    jobs, attempts, connections, actors = read_metadata(spark, tables_dir)
    rows = backfilled_samples(spark, jobs, attempts, connections, actors, read_table(spark, tables_dir, "metadata_changes"),
                              todo[0], todo[-1], seconds, prefix).withColumn("day", utc_date("ts")).where(F.col("day").isin(missing))
    if history is not None:  # ticks of other runs on these days stay
        mine = [ts_lit(t) for t in todo]
        rows = rows.unionByName(history.where(F.col("day").isin(missing) & ~F.col("ts").isin(mine)))
    stored(spark, rows, "backfill").repartition("day").write.partitionBy("day").mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").parquet(history_dir)
    return len(missing)


def metrics_backfill_job(spark: SparkSession, source_dir: str, start="2024-02-22 00:00:00", end="2024-02-29 00:00:00",
                         step=86400, prefix: str = "elt", history_dir: str | None = None) -> DataFrame:
    history_dir = history_dir or work_dir(spark, "backfill-history")
    backfill_metrics(spark, source_dir, history_dir, start, end, step, prefix)
    return _history(spark, history_dir).where(F.col("ts").between(ts_lit(start), ts_lit(end))).drop("day")
