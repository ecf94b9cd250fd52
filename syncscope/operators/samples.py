"""Queries over the published metric samples.

``metric_samples`` holds every sample each exporter instance published, with its labels
as JSON text. About 1% of rows are delivered twice (rows equal in cycle, metric and
labels are copies). Each query parses labels once into a map, derives the canonical
series key, and removes repeats only where they would change a count.

An instance's cycles are ordered by ts, then cycle_id. That order is computed on the
per-cycle table (one row per published cycle, about 1% of the samples), and samples are
joined to it by cycle id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from syncscope.functions.names import DEFAULT_PREFIX
from syncscope.functions.series import labels_map, series_key, sorted_pairs
from syncscope.sources.tables import read_table


def keyed_samples(samples: DataFrame, distinct: bool = True, keep_map: bool = False) -> DataFrame:
    """Samples with ``series`` (and ``label_map``), exact repeats removed when ``distinct``."""
    df = samples.dropDuplicates(["instance", "cycle_id", "metric", "labels"]) if distinct else samples
    df = df.withColumn("label_map", labels_map("labels")).withColumn("series", series_key("metric", "label_map"))
    return df if keep_map else df.drop("label_map")


def cycle_order(samples: DataFrame) -> DataFrame:
    """Published cycles per instance with their predecessor and position (``seq`` from 1)."""
    cycles = samples.groupBy("instance", "cycle_id").agg(F.max("ts").alias("ts"))
    w = Window.partitionBy("instance").orderBy("ts", "cycle_id")
    return cycles.select("instance", "cycle_id", "ts",
                         F.lag("cycle_id").over(w).alias("previous_cycle_id"),
                         F.row_number().over(w).alias("seq"))


def latest_cycles(samples: DataFrame) -> DataFrame:
    """Each instance's latest published cycle: largest ts, ties by larger cycle id."""
    per_cycle = samples.groupBy("instance", "cycle_id").agg(F.max("ts").alias("ts"))
    best = per_cycle.groupBy("instance").agg(F.max(F.struct("ts", "cycle_id")).alias("__b"))
    return best.select("instance", F.col("__b.cycle_id").alias("cycle_id"))


def series_catalog(samples: DataFrame) -> DataFrame:
    """Every series ever published per instance: first and last sighting and how many cycles
    carried it. Repeats cannot change these aggregates, so no separate deduplication."""
    keyed = keyed_samples(samples, distinct=False, keep_map=True)
    return keyed.groupBy("instance", "series").agg(
        F.any_value("metric").alias("metric"),
        F.any_value(sorted_pairs("label_map")).alias("labels"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.countDistinct("cycle_id").alias("cycles"),
    )


def _series_sets(samples: DataFrame) -> DataFrame:
    return keyed_samples(samples).select("instance", "cycle_id", "series", "value")


def stale_series(samples: DataFrame) -> DataFrame:
    """Series present in an instance's previous published cycle and absent from the next.

    Each series looks for itself one cycle position further on, within a window over its own
    samples, so no cycle's samples are joined with another's. Repeats don't change that and are
    removed from the few rows left.
    """
    order = cycle_order(samples).withColumn("next_cycle_id", F.lead("cycle_id").over(Window.partitionBy("instance").orderBy("seq")))
    placed = keyed_samples(samples, distinct=False).join(order.select("instance", "cycle_id", "seq", "next_cycle_id"),
                                                         ["instance", "cycle_id"])
    at_next = F.count(F.lit(1)).over(Window.partitionBy("instance", "series").orderBy("seq").rangeBetween(1, 1))
    gone = (placed.withColumn("__at_next", at_next)
                  .where(F.col("next_cycle_id").isNotNull() & ((F.col("__at_next") == 0) | F.col("series").isNull()))
                  .dropDuplicates(["instance", "cycle_id", "metric", "labels"]))
    return gone.select("instance", F.col("next_cycle_id").alias("cycle_id"), "series",
                       F.col("cycle_id").alias("previous_cycle_id"), F.col("value").alias("last_value"))


def series_churn(samples: DataFrame) -> DataFrame:
    """Per published cycle after the first: series added, removed and kept versus the
    previous cycle of the same instance.

    Each (instance, series) lists the cycle positions it appeared in; a series is kept
    at a cycle when it also appeared at the position just before. One window per series
    (bounded by the number of cycles) and one aggregate per cycle replace a join of
    every cycle's series set with its predecessor's.
    """
    order = cycle_order(samples)
    sets = keyed_samples(samples).select("instance", "cycle_id", "series").distinct()
    placed = sets.join(order.select("instance", "cycle_id", "seq"), ["instance", "cycle_id"])
    w = Window.partitionBy("instance", "series").orderBy("seq")
    flagged = placed.withColumn("__kept", F.lag("seq").over(w) == F.col("seq") - 1)
    per_cycle = flagged.groupBy("instance", "seq").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("__kept"), F.lit(1))).alias("kept"))
    prev = per_cycle.select("instance", (F.col("seq") + 1).alias("seq"), F.col("n").alias("n_prev"))
    out = (order.where(F.col("seq") > 1).select("instance", "cycle_id", "seq")
                .join(per_cycle, ["instance", "seq"], "left").join(prev, ["instance", "seq"], "left"))
    k = F.coalesce("kept", F.lit(0))
    return out.select("instance", "cycle_id",
                      (F.coalesce("n", F.lit(0)) - k).cast("bigint").alias("added"),
                      (F.coalesce("n_prev", F.lit(0)) - k).cast("bigint").alias("removed"),
                      k.cast("bigint").alias("kept"))


def _same_value(a: Column, b: Column) -> Column:
    return (a == b) | (F.isnan(a) & F.isnan(b))


def snapshot_diff(samples: DataFrame) -> DataFrame:
    """Series added, removed or changed between each instance's two latest published cycles."""
    order = cycle_order(samples)
    last_two = order.withColumn("__rank", F.row_number().over(
        Window.partitionBy("instance").orderBy(F.col("ts").desc(), F.col("cycle_id").desc()))).where("__rank <= 2")
    pair = last_two.groupBy("instance").agg(
        F.max(F.when(F.col("__rank") == 1, F.col("cycle_id"))).alias("new_cycle"),
        F.max(F.when(F.col("__rank") == 2, F.col("cycle_id"))).alias("old_cycle"),
    ).where(F.col("old_cycle").isNotNull())
    sets = _series_sets(samples.join(last_two, ["instance", "cycle_id"], "left_semi"))
    new = sets.join(pair.select("instance", F.col("new_cycle").alias("cycle_id")), ["instance", "cycle_id"]) \
              .select("instance", "series", F.col("value").alias("new_value"), F.lit(True).alias("__in_new"))
    old = sets.join(pair.select("instance", F.col("old_cycle").alias("cycle_id")), ["instance", "cycle_id"]) \
              .select("instance", "series", F.col("value").alias("old_value"), F.lit(True).alias("__in_old"))
    both = new.join(old, ["instance", "series"], "full_outer")
    change = (F.when(F.col("__in_old").isNull(), F.lit("added"))
               .when(F.col("__in_new").isNull(), F.lit("removed"))
               .when(~_same_value(F.col("old_value"), F.col("new_value")), F.lit("changed")))
    return both.select("instance", "series", change.alias("change"), "old_value", "new_value") \
               .where(F.col("change").isNotNull())


def latest_snapshot_samples(samples: DataFrame) -> DataFrame:
    """The distinct samples of each instance's latest published cycle, with label maps."""
    latest = latest_cycles(samples)
    return keyed_samples(samples.join(latest, ["instance", "cycle_id"], "left_semi"), keep_map=True)


def samples_with_info(samples: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Id-keyed samples of each latest snapshot with names from the same cycle's info metric."""
    info_metric = f"{prefix}_connection_info"
    latest = latest_snapshot_samples(samples)
    cid = F.col("label_map").getItem("connection_id")
    keyed = latest.where(cid.isNotNull())
    info = (keyed.where(F.col("metric") == info_metric)
                 .groupBy("instance", cid.alias("connection_id"))
                 .agg(F.min(F.struct("series", F.col("label_map").getItem("connection_name").alias("cn"),
                                     F.col("label_map").getItem("source_name").alias("sn"),
                                     F.col("label_map").getItem("destination_name").alias("dn"))).alias("__i")))
    data = keyed.where(F.col("metric") != info_metric).select(
        "instance", "metric", cid.alias("connection_id"), F.col("label_map").getItem("status").alias("status"),
        "value")
    out = data.join(info, ["instance", "connection_id"], "left")
    return out.select("instance", "metric", "connection_id", "status", "value",
                      F.col("__i.cn").alias("connection_name"), F.col("__i.sn").alias("source_name"),
                      F.col("__i.dn").alias("destination_name"))


def select_metric(samples: DataFrame, metric: str = "elt_sync_failed_last_1h",
                  match: dict[str, str] | None = None) -> DataFrame:
    """Rows of one metric, optionally only those carrying the given label values exactly."""
    rows = samples.where(F.col("metric") == F.lit(metric))
    if match:
        lm = labels_map("labels")
        cond = F.lit(True)
        for name, value in match.items():
            cond = cond & (lm.getItem(name) == F.lit(value)).eqNullSafe(True)
        rows = rows.where(cond)
    return rows.select("metric", "labels", "value", "ts", "cycle_id", "instance")


def sum_by_label(samples: DataFrame, metric: str = "elt_connection_status", label: str = "status") -> DataFrame:
    """Sum of one metric's values per label value in every published cycle."""
    rows = keyed_samples(samples.where(F.col("metric") == F.lit(metric)), keep_map=True)
    return rows.groupBy("instance", "cycle_id", F.col("label_map").getItem(label).alias("label_value")).agg(
        F.sum("value").alias("total"), F.count(F.lit(1)).alias("series"))


def topk_series(samples: DataFrame, metric: str = "elt_sync_last_duration_seconds", k: int = 10) -> DataFrame:
    """The k largest series of one metric per cycle (NaN last, ties by series).

    ``row_number() <= k`` plans a partial per-task top-k before the shuffle.
    """
    rows = keyed_samples(samples.where(F.col("metric") == F.lit(metric)))
    w = Window.partitionBy("instance", "cycle_id").orderBy(F.isnan("value").asc(), F.col("value").desc(),
                                                           F.col("series").asc())
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= int(k))
    return ranked.select("instance", "cycle_id", F.col("rank").cast("bigint").alias("rank"), "series", "value")


def series_cardinality(samples: DataFrame) -> DataFrame:
    """Distinct series and sample rows per metric in every published cycle."""
    rows = keyed_samples(samples)
    return rows.groupBy("instance", "cycle_id", "metric").agg(
        F.countDistinct("series").alias("series"), F.count(F.lit(1)).alias("row_count"))


def label_changes(samples: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Renames and status flips of connections across each instance's published cycles."""
    info, status = f"{prefix}_connection_info", f"{prefix}_connection_status"
    rows = samples.where(F.col("metric").isin(info, status)).withColumn("label_map", labels_map("labels"))
    attr = F.when(F.col("metric") == info, F.lit("connection_name")).otherwise(F.lit("status"))
    value = F.when(F.col("metric") == info, F.col("label_map").getItem("connection_name")) \
             .otherwise(F.col("label_map").getItem("status"))
    cid = F.col("label_map").getItem("connection_id")
    per_cycle = (rows.where(cid.isNotNull())
                     .groupBy("instance", cid.alias("connection_id"), attr.alias("attribute"), "cycle_id")
                     .agg(F.min(value).alias("value"), F.max("ts").alias("ts"))
                     .where(F.col("value").isNotNull()))
    w = Window.partitionBy("instance", "connection_id", "attribute").orderBy("ts", "cycle_id")
    changed = per_cycle.withColumn("old_value", F.lag("value").over(w))
    return changed.where(F.col("old_value").isNotNull() & (F.col("old_value") != F.col("value"))).select(
        "instance", "connection_id", "attribute", "cycle_id", "old_value", F.col("value").alias("new_value"))


def connection_panel_wide(samples: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """One wide row per connection of each latest snapshot: names, status and sync values."""
    latest = latest_snapshot_samples(samples)
    lm = F.col("label_map")
    rows = latest.where(lm.getItem("connection_id").isNotNull())

    def pick(metric_suffix: str, field: Column) -> Column:
        chosen = F.when(F.col("metric") == F.lit(f"{prefix}_{metric_suffix}"), F.struct("series", field.alias("x")))
        return F.min(chosen).getField("x")

    return rows.groupBy("instance", lm.getItem("connection_id").alias("connection_id")).agg(
        pick("connection_info", lm.getItem("connection_name")).alias("connection_name"),
        pick("connection_info", lm.getItem("source_name")).alias("source_name"),
        pick("connection_info", lm.getItem("destination_name")).alias("destination_name"),
        pick("connection_status", lm.getItem("status")).alias("status"),
        pick("sync_last_duration_seconds", F.col("value")).alias("duration_seconds"),
        pick("sync_records_committed", F.col("value")).alias("records_committed"),
        pick("sync_records_emitted", F.col("value")).alias("records_emitted"),
        pick("sync_bytes_committed", F.col("value")).alias("bytes_committed"),
        pick("sync_bytes_emitted", F.col("value")).alias("bytes_emitted"),
    )


def _samples(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "metric_samples")


def series_catalog_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return series_catalog(_samples(spark, source_dir))


def stale_series_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stale_series(_samples(spark, source_dir))


def series_churn_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return series_churn(_samples(spark, source_dir))


def snapshot_diff_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return snapshot_diff(_samples(spark, source_dir))


def samples_with_info_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return samples_with_info(_samples(spark, source_dir))


def select_metric_job(spark: SparkSession, source_dir: str, metric: str = "elt_sync_failed_last_1h",
                      match: dict[str, str] | None = None) -> DataFrame:
    return select_metric(_samples(spark, source_dir), metric, match)


def sum_by_label_job(spark: SparkSession, source_dir: str, metric: str = "elt_connection_status",
                     label: str = "status") -> DataFrame:
    return sum_by_label(_samples(spark, source_dir), metric, label)


def topk_series_job(spark: SparkSession, source_dir: str, metric: str = "elt_sync_last_duration_seconds",
                    k: int = 10) -> DataFrame:
    return topk_series(_samples(spark, source_dir), metric, k)


def series_cardinality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return series_cardinality(_samples(spark, source_dir))


def label_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return label_changes(_samples(spark, source_dir))


def connection_panel_wide_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return connection_panel_wide(_samples(spark, source_dir))
