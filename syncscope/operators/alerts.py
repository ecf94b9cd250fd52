"""Monitor rules evaluated against what the exporter showed.

A rule watches one metric and fires for a visible sample when ``value <comparison>
threshold`` holds (NaN never fires). The visible state of an instance at a cycle is the
three health gauges computed for that cycle plus the data samples of its latest ok
cycle at or before it (the published ``*_exporter_*`` samples are replaced by the
computed ones).

Whether a data sample fires does not depend on the cycle that views it, so rules are
evaluated once per published sample and only the firing samples are fanned out to the
cycles that saw them. The rules table is a fixed configuration of a handful of rows, so
it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from syncscope.functions.names import DEFAULT_PREFIX
from syncscope.operators.health import health_samples, source_cycles
from syncscope.operators.samples import keyed_samples
from syncscope.sources.tables import read_table

# Comparison operators a rule may use.
COMPARISONS = ("<", "<=", ">", ">=", "==", "!=")


def fires(value: Column, comparison: Column, threshold: Column) -> Column:
    """``value comparison threshold``, false for NaN values and unknown operators."""
    test = (F.when(comparison == "<", value < threshold)
             .when(comparison == "<=", value <= threshold)
             .when(comparison == ">", value > threshold)
             .when(comparison == ">=", value >= threshold)
             .when(comparison == "==", value == threshold)
             .when(comparison == "!=", value != threshold)
             .otherwise(F.lit(False)))
    return F.coalesce(~F.isnan(value) & test, F.lit(False))


def _rules(rules: DataFrame) -> DataFrame:
    return F.broadcast(rules.select("rule_id", "rule_name", "severity", F.col("metric").alias("__rule_metric"),
                                    "comparison", "threshold"))


def _firing(rows: DataFrame, rules: DataFrame) -> DataFrame:
    joined = rows.join(_rules(rules), F.col("metric") == F.col("__rule_metric"))
    return joined.where(fires(F.col("value"), F.col("comparison"), F.col("threshold"))).drop(
        "__rule_metric", "comparison", "threshold")


def alert_history(rules: DataFrame, cycles: DataFrame, samples: DataFrame,
                  prefix: str = DEFAULT_PREFIX, at_cycles: DataFrame | None = None) -> DataFrame:
    """Every (cycle, rule, visible sample) that fires at that cycle.

    ``at_cycles`` (instance, cycle_id) restricts the viewing cycles, e.g. to the latest.
    """
    exporter = f"{prefix}\\_exporter\\_%"
    health = health_samples(cycles, prefix)
    if at_cycles is not None:
        health = health.join(at_cycles, ["instance", "cycle_id"], "left_semi")
    health = _firing(health, rules).select(
        "instance", "cycle_id", "ts", "rule_id", "rule_name", "severity", "series", "value")
    watched = F.broadcast(rules.select(F.col("metric")).distinct())
    candidates = samples.where(~F.col("metric").like(exporter)).join(watched, "metric", "left_semi")
    data = keyed_samples(candidates).select(
        F.col("cycle_id").alias("source_cycle_id"), "metric", "series", "value")
    data_firing = _firing(data, rules)
    viewers = source_cycles(cycles).where(F.col("source_cycle_id").isNotNull()).select(
        "instance", "cycle_id", "ts", "source_cycle_id")
    if at_cycles is not None:
        viewers = viewers.join(at_cycles, ["instance", "cycle_id"], "left_semi")
    seen = viewers.join(data_firing, "source_cycle_id").select(
        "instance", "cycle_id", "ts", "rule_id", "rule_name", "severity", "series", "value")
    return health.unionByName(seen)


def threshold_alerts(rules: DataFrame, cycles: DataFrame, samples: DataFrame,
                     prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Alerts firing at each instance's last cycle."""
    last = (cycles.groupBy("instance").agg(F.max(F.struct("ts", "cycle_id")).alias("__l"))
                  .select("instance", F.col("__l.cycle_id").alias("cycle_id")))
    history = alert_history(rules, cycles, samples, prefix, at_cycles=last)
    return history.select(
        "instance", "rule_id", "rule_name", "severity", "series", "value")


def alert_episodes(rules: DataFrame, cycles: DataFrame, samples: DataFrame,
                   prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Maximal runs of consecutive cycles in which a rule fires for the same series."""
    order = Window.partitionBy("instance").orderBy("ts", "cycle_id")
    seq = cycles.select("instance", "cycle_id", F.row_number().over(order).alias("seq"))
    last_seq = seq.groupBy("instance").agg(F.max("seq").alias("__max_seq"))
    history = alert_history(rules, cycles, samples, prefix).join(seq, ["instance", "cycle_id"])
    island = F.col("seq") - F.row_number().over(Window.partitionBy("instance", "rule_id", "series").orderBy("seq"))
    runs = history.withColumn("__grp", island).groupBy("instance", "rule_id", "series", "__grp").agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("last_fired_at"),
        F.count(F.lit(1)).alias("cycles"), F.max("seq").alias("__end"))
    out = runs.join(last_seq, "instance")
    return out.select("instance", "rule_id", "series", "started_at", "last_fired_at",
                      F.col("cycles").cast("bigint"), (F.col("__end") < F.col("__max_seq")).alias("resolved"))


def _read3(spark: SparkSession, source_dir: str):
    return (read_table(spark, source_dir, "alert_rules"), read_table(spark, source_dir, "cycles"),
            read_table(spark, source_dir, "metric_samples"))


def threshold_alerts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return threshold_alerts(*_read3(spark, source_dir))


def alert_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return alert_history(*_read3(spark, source_dir)).select("instance", "cycle_id", "ts", "rule_id", "series",
                                                            "value")


def alert_episodes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return alert_episodes(*_read3(spark, source_dir))
