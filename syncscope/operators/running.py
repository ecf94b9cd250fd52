"""How many sync attempts ran at once in every past hour, rebuilt from their start and finish times.

A sweep over time: an attempt adds 1 at its start and takes 1 away at its finish. The number
running at any moment is the sum of everything up to it. One running sum over all attempts would
pass through one task. So time is cut into minutes. The sums inside a minute are windows of
their own, and what carries over from earlier minutes is a sum over a table of one row per minute,
whose size depends on the arguments alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncscope.functions.columns import utc_instant
from syncscope.sources.tables import read_table

MINUTE = 60_000_000
HOUR = 60 * MINUTE


def _micros(value) -> int:
    return int(utc_instant(value).timestamp()) * 1_000_000


def running_history(spark: SparkSession, attempts: DataFrame, start="2024-01-01 00:00:00", end="2024-03-01 00:00:00") -> DataFrame:
    """One row per hour from ``start`` to before ``end`` (full hours): attempts running at peak and on average.

    Each distinct attempt id counts once. It runs from its creation up to but not including its last update,
    and never if that is missing or not later. peak_at is the first moment of the hour at which the peak is
    reached. unfinished counts attempts still marked running, without an update, that began before the hour's end.
    """
    low, high = _micros(start), _micros(end)
    if low % HOUR or high % HOUR:
        raise ValueError("start and end must be full hours")
    hours = max(0, (high - low) // HOUR)
    tries = attempts.select("id", F.unix_micros("created_at").alias("a"), F.unix_micros("updated_at").alias("b"), "status").dropDuplicates(["id"])

    ran = tries.where((F.col("b") > F.col("a")) & (F.col("b") > low) & (F.col("a") < high))
    changes = ran.select(F.explode(F.array(
        F.struct(F.greatest("a", F.lit(low)).alias("t"), F.lit(1).cast("long").alias("d")),
        F.struct(F.col("b").alias("t"), F.lit(-1).cast("long").alias("d")))).alias("e")).select("e.*").where(F.col("t") < high)
    every_minute = spark.range(hours * 60).select((F.col("id") * MINUTE + low).alias("t"), F.lit(0).cast("long").alias("d"))
    moments = changes.unionByName(every_minute).groupBy("t").agg(F.sum("d").alias("d")) \
                     .withColumn("minute", F.floor((F.col("t") - low) / MINUTE))

    inside = Window.partitionBy("minute").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = moments.groupBy("minute").agg(F.sum("d").alias("sum")) \
                     .select("minute", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("carried"))
    running = moments.withColumn("inside", F.sum("d").over(inside)).join(carried, "minute") \
                     .withColumn("hour", F.floor(F.col("minute") / 60)).withColumn("n", F.col("carried") + F.col("inside"))
    hour_end = (F.col("hour") + 1) * HOUR + low
    per_hour = running.groupBy("hour").agg(
        F.max(F.struct("n", (-F.col("t")).alias("t"))).alias("top"),
        F.min(F.struct("minute", "carried")).alias("first"),
        F.sum(F.col("d") * (hour_end - F.col("t"))).alias("changed"))  # running time that the hour's changes add or take

    began = F.greatest(F.floor((F.col("a") - low) / HOUR), F.lit(0))
    open_ones = tries.where(F.col("b").isNull() & (F.lower("status") == "running") & (F.col("a") < high)) \
                     .groupBy(began.alias("hour")).agg(F.count(F.lit(1)).alias("open"))
    so_far = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return per_hour.join(open_ones, "hour", "left").select(
        F.timestamp_micros(F.col("hour") * HOUR + low).alias("hour"), F.col("top.n").alias("peak"),
        F.timestamp_micros(-F.col("top.t")).alias("peak_at"),
        ((F.col("first.carried") * HOUR + F.col("changed")) / F.lit(float(HOUR))).alias("mean_running"),
        F.coalesce(F.sum("open").over(so_far), F.lit(0)).alias("unfinished"))


def running_history_job(spark: SparkSession, source_dir: str, start="2024-01-01 00:00:00", end="2024-03-01 00:00:00") -> DataFrame:
    return running_history(spark, read_table(spark, source_dir, "attempts", ("id", "created_at", "updated_at", "status")), start, end)
