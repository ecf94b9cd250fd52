"""Approximate aggregates with mergeable, bounded-size sketches.

Each sketch is built per task and merged in the shuffle (partial aggregation), so the
memory per group is fixed whatever the data size, and a hot key costs no more than any
other key.

* distinct counts use the HLL sketch aggregate (``hll_sketch_agg``) with 2^16 buckets:
  relative standard error about 0.4%, and exact (coupon mode) for small counts;
* quantiles use ``percentile_approx`` with accuracy 10,000: rank error at most n/10,000.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncscope.functions.columns import at_or_after, duration_seconds, is_sync_job, ts_lit, utc_instant
from syncscope.operators.attempts import ATTEMPT_COLUMNS, JOB_COLUMNS, run_candidates
from syncscope.operators.jobs import DEFAULT_AS_OF
from syncscope.operators.samples import keyed_samples
from syncscope.sources.tables import read_table

HLL_LG_K = 16
QUANTILE_ACCURACY = 10_000


def approx_distinct(c: str | Column) -> Column:
    """Approximate distinct count of the non-NULL values of a column, as a double."""
    return F.coalesce(F.round(F.hll_sketch_estimate(F.hll_sketch_agg(c, HLL_LG_K))).cast("double"), F.lit(0.0))


def approx_distinct_failing_connections(jobs: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct connections with a failed job in the trailing day and week, estimated."""
    t = utc_instant(as_of)
    day, week = ts_lit(t - timedelta(days=1)), ts_lit(t - timedelta(days=7))
    failed = jobs.where((F.lower(F.col("status")) == "failed") & at_or_after(week) & F.col("config_id").isNotNull())
    in_day = at_or_after(day)
    return failed.agg(
        approx_distinct(F.when(in_day, F.col("config_id"))).alias("failing_24h"),
        approx_distinct("config_id").alias("failing_7d"),
    )


def approx_series_cardinality(samples: DataFrame) -> DataFrame:
    """Estimated distinct series per instance and metric over the whole history."""
    keyed = keyed_samples(samples, distinct=False)
    return keyed.groupBy("instance", "metric").agg(approx_distinct("series").alias("distinct_series"))


def approx_duration_quantiles(jobs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Approximate median, p90 and p99 attempt duration per connection over all sync history."""
    sync = jobs.where(is_sync_job("scope", "config_type"))
    runs = run_candidates(sync, attempts, distinct=True).where(F.col("attempt_id").isNotNull())
    d = duration_seconds("started_at", "finished_at")
    q = F.percentile_approx(d, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = runs.groupBy(F.col("config_id").alias("connection_id")).agg(
        F.count(F.lit(1)).alias("attempts"), q.alias("__q"))
    return agg.select("connection_id", "attempts", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"),
                      F.col("__q")[2].alias("p99"))


def approx_top_failing_connections(spark: SparkSession, jobs: DataFrame, share: float = 0.01) -> DataFrame:
    """Connections with more than ``share`` of all failed sync jobs.

    Failed sync jobs are counted per connection in one aggregate with map-side combine;
    the total is the sum of those counts, computed from the (much smaller) per-connection
    table. Counts are exact, which meets any approximation bound.
    """
    failed = jobs.where(is_sync_job("scope", "config_type") & (F.lower(F.col("status")) == "failed"))
    per_conn = failed.groupBy(F.col("config_id").alias("connection_id")).agg(
        F.count(F.lit(1)).cast("double").alias("est_failed"))
    total = per_conn.agg(F.sum("est_failed").alias("__total"))
    return per_conn.join(F.broadcast(total), F.col("est_failed") > F.col("__total") * F.lit(float(share))) \
                   .select("connection_id", "est_failed")


def approx_distinct_failing_connections_job(spark: SparkSession, source_dir: str,
                                            as_of=DEFAULT_AS_OF) -> DataFrame:
    return approx_distinct_failing_connections(
        read_table(spark, source_dir, "jobs", ("config_id", "status", "created_at", "updated_at")), as_of)


def approx_series_cardinality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_series_cardinality(read_table(spark, source_dir, "metric_samples"))


def approx_duration_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_duration_quantiles(read_table(spark, source_dir, "jobs", JOB_COLUMNS),
                                     read_table(spark, source_dir, "attempts", ATTEMPT_COLUMNS))


def approx_top_failing_connections_job(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    return approx_top_failing_connections(spark, read_table(spark, source_dir, "jobs", JOB_COLUMNS), share)
