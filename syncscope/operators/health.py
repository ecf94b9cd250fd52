"""Exporter health from the collection log (``cycles``) and what a reader saw after each cycle.

A cycle is all or nothing: after a failed cycle the exporter reports ``up = 0`` and the
new duration, while the data samples and the last-success time keep the values of the
latest successful cycle. Cycles of an instance are ordered by ts, then cycle_id; rows
written out of order in the file do not matter because every step sorts by that order.
Windows here are partitioned by instance over the cycle log, one row per cycle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from syncscope.functions.columns import epoch_seconds, utc_date
from syncscope.functions.names import DEFAULT_PREFIX, HEALTH_SUFFIXES
from syncscope.operators.samples import keyed_samples
from syncscope.sources.tables import read_table


def _order():
    return Window.partitionBy("instance").orderBy("ts", "cycle_id")


def _upto():
    return _order().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def collection_health(cycles: DataFrame) -> DataFrame:
    """The three health values after every cycle: up, last success time, last duration."""
    last_ok_ts = F.max(F.when(F.col("ok"), F.col("ts"))).over(_upto())
    return cycles.select(
        "instance", "cycle_id", "ts",
        F.when(F.col("ok"), F.lit(1.0)).otherwise(F.lit(0.0)).alias("exporter_up"),
        F.coalesce(epoch_seconds(last_ok_ts), F.lit(0.0)).alias("last_success_timestamp_seconds"),
        F.col("duration_seconds").cast("double").alias("last_collection_duration_seconds"),
    )


def source_cycles(cycles: DataFrame) -> DataFrame:
    """Each cycle with the latest ok cycle of its instance at or before it (NULL if none)."""
    src = F.last(F.when(F.col("ok"), F.col("cycle_id")), ignorenulls=True).over(_upto())
    return cycles.select("instance", "cycle_id", "ts", "ok", src.alias("source_cycle_id"))


def last_good_snapshot(cycles: DataFrame, samples: DataFrame) -> DataFrame:
    """For every cycle, the samples a reader saw: those of the latest ok cycle at or before it."""
    src = source_cycles(cycles).where(F.col("source_cycle_id").isNotNull())
    data = keyed_samples(samples).select(F.col("cycle_id").alias("source_cycle_id"), "series", "value")
    return src.join(data, "source_cycle_id").select("instance", "cycle_id", "series", "source_cycle_id", "value")


def health_samples(cycles: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """The three health gauges after every cycle as unlabelled samples (series = metric)."""
    health = collection_health(cycles)
    names = [f"{prefix}_{s}" for s in HEALTH_SUFFIXES]
    cols = ("exporter_up", "last_success_timestamp_seconds", "last_collection_duration_seconds")
    long = health.select("instance", "cycle_id", "ts", F.explode(F.array(*[
        F.struct(F.lit(n).alias("metric"), F.col(c).alias("value")) for n, c in zip(names, cols)])).alias("__kv"))
    return long.select("instance", "cycle_id", "ts", F.col("__kv.metric").alias("metric"),
                       F.col("__kv.metric").alias("series"), F.col("__kv.value").alias("value"))


def exporter_downtime(cycles: DataFrame) -> DataFrame:
    """Runs of consecutive failed cycles per instance, with length, errors and recovery time."""
    seq = cycles.withColumn("seq", F.row_number().over(_order()))
    failed = seq.where(~F.col("ok"))
    island = F.col("seq") - F.row_number().over(Window.partitionBy("instance").orderBy("seq"))
    runs = failed.withColumn("__grp", island).groupBy("instance", "__grp").agg(
        F.min(F.struct("seq", "ts")).alias("__first"),
        F.max(F.struct("seq", "ts")).alias("__last"),
        F.count(F.lit(1)).alias("failed_cycles"),
        F.array_sort(F.collect_set("error_class")).alias("error_classes"),
        F.sum("duration_seconds").alias("total_duration_seconds"),
    )
    nxt = seq.select("instance", (F.col("seq") - 1).alias("__last_seq"), F.col("ts").alias("recovered_at"))
    out = runs.withColumn("__last_seq", F.col("__last.seq")).join(nxt, ["instance", "__last_seq"], "left")
    return out.select("instance", F.col("__first.ts").alias("first_failed_at"),
                      F.col("__last.ts").alias("last_failed_at"), F.col("failed_cycles").cast("bigint"),
                      "recovered_at", "error_classes", "total_duration_seconds")


def exporter_daily_availability(cycles: DataFrame, timeout_seconds: float = 10.0) -> DataFrame:
    """Per instance and UTC day: cycles, successes, availability and durations."""
    return cycles.groupBy("instance", utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("cycles"),
        F.count(F.when(F.col("ok"), F.lit(1))).alias("ok_cycles"),
        F.mean("duration_seconds").alias("mean_duration_seconds"),
        F.max("duration_seconds").alias("max_duration_seconds"),
        F.count(F.when(~F.col("ok") & (F.col("duration_seconds") >= timeout_seconds), F.lit(1)))
         .alias("failed_timeouts"),
    ).select("instance", "day", "cycles", "ok_cycles",
             (F.col("ok_cycles") / F.col("cycles")).alias("availability"),
             "mean_duration_seconds", "max_duration_seconds", "failed_timeouts")


def collection_health_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return collection_health(read_table(spark, source_dir, "cycles"))


def last_good_snapshot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return last_good_snapshot(read_table(spark, source_dir, "cycles"), read_table(spark, source_dir, "metric_samples"))


def exporter_downtime_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return exporter_downtime(read_table(spark, source_dir, "cycles"))


def exporter_daily_availability_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return exporter_daily_availability(read_table(spark, source_dir, "cycles"))
