"""Job counts: running jobs, trailing outcome counts and per-connection failure views.

``jobs`` is the large fact table: one row per run. Every count here is a single
aggregate with map-side partial aggregation, so a pipeline that owns a large share of
all jobs is combined inside each task before anything is shuffled. Trailing windows
are written as ``updated >= t OR (updated IS NULL AND created >= t)`` so that the
filter reaches the Parquet scan.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from syncscope.functions.columns import (
    CONNECTION_STATUSES, JOB_STATUSES, RUNNING_STATUSES, at_or_after, event_time, is_live, is_sync_job,
    normalize_status, ts_lit, utc_instant,
)
from syncscope.sources.tables import read_table

DEFAULT_AS_OF = "2024-02-29 18:00:00"


def _status_is(word: str) -> Column:
    return F.lower(F.col("status")) == F.lit(word)


def _count_if(cond: Column) -> Column:
    # count() of a CASE without ELSE: 0 on empty input, never NULL
    return F.count(F.when(cond, F.lit(1)))


def sync_jobs(jobs: DataFrame) -> DataFrame:
    """Jobs whose scope and config type both equal 'sync' after lower-casing."""
    return jobs.where(is_sync_job("scope", "config_type"))


def recent_jobs(jobs: DataFrame, as_of=DEFAULT_AS_OF, hours: float = 24) -> DataFrame:
    """Jobs whose event time (update, else creation) is at or after ``as_of - hours``.

    There is no upper bound: jobs dated after ``as_of`` stay.
    """
    cutoff = ts_lit(utc_instant(as_of) - timedelta(hours=hours))
    return jobs.where(at_or_after(cutoff))


def running_jobs(jobs: DataFrame) -> DataFrame:
    """One row: jobs whose lower-cased status is running, pending or incomplete, any kind or age."""
    return jobs.agg(_count_if(F.lower(F.col("status")).isin(*RUNNING_STATUSES)).alias("running_jobs"))


def job_outcome_counts(jobs: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row of four trailing counts at ``as_of``, over all jobs, in one pass.

    failed_last_1h uses a 1 hour window; the other three a 24 hour window. Bounds are
    inclusive with no upper bound.
    """
    t = utc_instant(as_of)
    cut_1h, cut_24h = ts_lit(t - timedelta(hours=1)), ts_lit(t - timedelta(hours=24))
    recent = jobs.select("status", "created_at", "updated_at").where(at_or_after(cut_24h))
    et = event_time()
    return recent.agg(
        _count_if(_status_is("failed") & (et >= cut_1h)).alias("failed_last_1h"),
        _count_if(_status_is("failed")).alias("failed_last_24h"),
        _count_if(_status_is("succeeded")).alias("succeeded_last_24h"),
        _count_if(_status_is("cancelled")).alias("cancelled_last_24h"),
    )


def job_counts(jobs: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """running_jobs and the four outcome counts as one row, from a single scan of jobs."""
    t = utc_instant(as_of)
    cut_1h, cut_24h = ts_lit(t - timedelta(hours=1)), ts_lit(t - timedelta(hours=24))
    in_24h = at_or_after(cut_24h)
    in_1h = at_or_after(cut_1h)
    return jobs.select("status", "created_at", "updated_at").agg(
        _count_if(F.lower(F.col("status")).isin(*RUNNING_STATUSES)).alias("running_jobs"),
        _count_if(_status_is("failed") & in_1h).alias("failed_last_1h"),
        _count_if(_status_is("failed") & in_24h).alias("failed_last_24h"),
        _count_if(_status_is("succeeded") & in_24h).alias("succeeded_last_24h"),
        _count_if(_status_is("cancelled") & in_24h).alias("cancelled_last_24h"),
    )


def status_vocabulary(connections: DataFrame, jobs: DataFrame) -> DataFrame:
    """Every raw status in connections and jobs with its count, normalised form and whether
    the reports recognise it."""
    raw = (connections.select(F.lit("connections").alias("table_name"), F.col("status").alias("raw_status"))
           .unionByName(jobs.select(F.lit("jobs").alias("table_name"), F.col("status").alias("raw_status"))))
    counted = raw.groupBy("table_name", "raw_status").agg(F.count(F.lit(1)).alias("row_count"))
    normalized = normalize_status("raw_status")
    recognised = (F.when(F.col("table_name") == "connections", normalized.isin(*CONNECTION_STATUSES))
                  .otherwise(normalized.isin(*JOB_STATUSES)))
    return counted.select("table_name", "raw_status", "row_count", normalized.alias("normalized"),
                          recognised.alias("recognised"))


def orphan_sync_jobs(jobs: DataFrame, connections: DataFrame) -> DataFrame:
    """Sync jobs whose config_id is NULL or equals no connection id exactly."""
    orphans = sync_jobs(jobs).join(connections.select(F.col("id").alias("__cid")),
                                   F.col("config_id") == F.col("__cid"), "left_anti")
    reason = F.when(F.col("config_id").isNull(), F.lit("null_config_id")).otherwise(F.lit("no_connection"))
    return orphans.select("id", "config_id", "status", "created_at", "updated_at", reason.alias("reason"))


def failure_rate_by_connection(jobs: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per config_id, sync jobs in the trailing 24 hours and the share that failed."""
    recent = recent_jobs(sync_jobs(jobs.select("config_id", "scope", "config_type", "status", "created_at",
                                               "updated_at")), as_of, 24)
    agg = recent.groupBy(F.col("config_id").alias("connection_id")).agg(
        F.count(F.lit(1)).alias("jobs"),
        _count_if(_status_is("failed")).alias("failed"),
        _count_if(_status_is("succeeded")).alias("succeeded"),
        _count_if(_status_is("cancelled")).alias("cancelled"),
    )
    finished = F.col("failed") + F.col("succeeded") + F.col("cancelled")
    rate = F.when(finished > 0, F.col("failed").cast("double") / finished.cast("double"))
    return agg.withColumn("failure_rate", rate)


def actor_blast_radius(actors: DataFrame, connections: DataFrame, jobs: DataFrame,
                       as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per actor: live connections using it, their failed sync jobs over 24 hours, and how
    many of those connections failed at least once."""
    live = connections.where(is_live("tombstone"))
    ends = (live.select(F.col("id").alias("connection_id"),
                        F.explode(F.array_distinct(F.array("source_id", "destination_id"))).alias("actor_id"))
                .where(F.col("actor_id").isNotNull()))
    failed = (recent_jobs(sync_jobs(jobs.select("config_id", "scope", "config_type", "status", "created_at",
                                                "updated_at")), as_of, 24)
              .where(_status_is("failed"))
              .groupBy(F.col("config_id").alias("connection_id"))
              .agg(F.count(F.lit(1)).alias("failed")))
    per_actor = (ends.join(failed, "connection_id", "left")
                     .groupBy("actor_id")
                     .agg(F.count(F.lit(1)).alias("live_connections"),
                          F.coalesce(F.sum("failed"), F.lit(0)).alias("failed_jobs_24h"),
                          _count_if(F.col("failed") > 0).alias("failing_connections")))
    out = actors.select(F.col("id").alias("actor_id"), F.col("name").alias("actor_name")).join(
        per_actor, "actor_id", "left")
    return out.select(
        "actor_id", "actor_name",
        F.coalesce("live_connections", F.lit(0)).cast("bigint").alias("live_connections"),
        F.coalesce("failed_jobs_24h", F.lit(0)).cast("bigint").alias("failed_jobs_24h"),
        F.coalesce("failing_connections", F.lit(0)).cast("bigint").alias("failing_connections"),
    )


def watchlist_overview(watchlist: DataFrame, connections: DataFrame, jobs: DataFrame,
                       as_of=DEFAULT_AS_OF) -> DataFrame:
    """One line per watchlisted connection id: teams, whether it exists and is live, its
    status, and its failed and succeeded sync jobs over the trailing day."""
    listed = (watchlist.groupBy("connection_id")
                       .agg(F.array_sort(F.collect_set("team")).alias("teams")))
    conn = connections.select(F.col("id").alias("connection_id"), "status", "tombstone",
                              F.lit(True).alias("__found"))
    recent = recent_jobs(sync_jobs(jobs.select("config_id", "scope", "config_type", "status", "created_at",
                                               "updated_at")), as_of, 24)
    watched = recent.join(listed.select(F.col("connection_id").alias("config_id")), "config_id", "left_semi")
    counts = watched.groupBy(F.col("config_id").alias("connection_id")).agg(
        _count_if(_status_is("failed")).alias("failed_24h"),
        _count_if(_status_is("succeeded")).alias("succeeded_24h"),
    )
    out = listed.join(conn, "connection_id", "left").join(counts, "connection_id", "left")
    found = F.coalesce(F.col("__found"), F.lit(False))
    return out.select(
        "connection_id", "teams",
        found.alias("found"),
        (found & is_live("tombstone")).alias("live"),
        F.when(found, normalize_status("status")).alias("status"),
        F.coalesce("failed_24h", F.lit(0)).cast("bigint").alias("failed_24h"),
        F.coalesce("succeeded_24h", F.lit(0)).cast("bigint").alias("succeeded_24h"),
    )


def _step_seconds(step) -> int:
    if isinstance(step, timedelta):
        seconds = step.total_seconds()
    else:
        seconds = float(step)
    if seconds <= 0 or 3600 % seconds != 0 or seconds != int(seconds):
        raise ValueError(f"step must be a whole number of seconds dividing one hour, got {step!r}")
    return int(seconds)


class TickGrid:
    """Ticks ``start + k*step`` (k = 0..n) and the bucket of width ``step`` of each instant.

    Bucket k covers ``[start + k*step, start + (k+1)*step)``; because ``step`` divides one
    hour, the windows ``[tick - 1 h, tick)`` and ``[tick - 24 h, tick)`` are whole runs of
    buckets.
    """

    def __init__(self, start, end, step):
        self.step_s = _step_seconds(step)
        self.t0, t1 = utc_instant(start), utc_instant(end)
        self.n_ticks = int((t1 - self.t0).total_seconds() // self.step_s)
        self.per_hour, self.per_day = 3600 // self.step_s, 86400 // self.step_s
        self.step_us = self.step_s * 1_000_000

    def relevant(self) -> Column:
        """Jobs whose event time can fall in some tick's 24 hour window."""
        lo = ts_lit(self.t0 - timedelta(hours=24))
        hi = ts_lit(self.t0 + timedelta(seconds=self.n_ticks * self.step_s))
        return at_or_after(lo) & (event_time() < hi)

    def bucket(self) -> Column:
        return F.floor((F.unix_micros(event_time()) - F.unix_micros(ts_lit(self.t0))) / F.lit(self.step_us)) \
                .cast("bigint")

    def tick(self, idx: Column) -> Column:
        return F.timestamp_micros(F.unix_micros(ts_lit(self.t0)) + idx * F.lit(self.step_us))


HISTORY_COUNTS = ("failed_last_1h", "failed_last_24h", "succeeded_last_24h", "cancelled_last_24h")


def bucket_counts(jobs: DataFrame, grid: TickGrid) -> DataFrame:
    """Failed, succeeded and cancelled jobs per bucket (idx, f, s, c): one partial aggregate."""
    rows = jobs.select("status", "created_at", "updated_at").where(grid.relevant())
    return rows.groupBy(grid.bucket().alias("idx")).agg(
        _count_if(_status_is("failed")).alias("f"),
        _count_if(_status_is("succeeded")).alias("s"),
        _count_if(_status_is("cancelled")).alias("c"),
    )


def ticks_from_buckets(spark: SparkSession, per_bucket: DataFrame, grid: TickGrid) -> DataFrame:
    """Sum bucket counts over each tick's trailing windows.

    The grid has n + 24 h / step rows, a size set by the arguments alone, so the range
    windows over it are small whatever the job history.
    """
    dense = (spark.range(-grid.per_day, grid.n_ticks + 1).select(F.col("id").alias("idx"))
                  .join(per_bucket, "idx", "left").na.fill(0, ["f", "s", "c"]))
    w = Window.orderBy("idx")
    hour_w, day_w = w.rangeBetween(-grid.per_hour, -1), w.rangeBetween(-grid.per_day, -1)
    out = dense.select(
        "idx",
        F.coalesce(F.sum("f").over(hour_w), F.lit(0)).alias("failed_last_1h"),
        F.coalesce(F.sum("f").over(day_w), F.lit(0)).alias("failed_last_24h"),
        F.coalesce(F.sum("s").over(day_w), F.lit(0)).alias("succeeded_last_24h"),
        F.coalesce(F.sum("c").over(day_w), F.lit(0)).alias("cancelled_last_24h"),
    ).where(F.col("idx") >= 0)
    return out.select(grid.tick(F.col("idx")).alias("tick"), *[F.col(c).cast("bigint").alias(c) for c in HISTORY_COUNTS])


def job_count_history(spark: SparkSession, jobs: DataFrame, start="2024-02-28 18:00:00",
                      end=DEFAULT_AS_OF, step=3600) -> DataFrame:
    """The four trailing outcome counts at every tick ``start + k*step`` up to ``end``.

    At a tick, a window covers event times in ``[tick - w, tick)``. Jobs are counted per
    ``step``-wide bucket in one pass, then summed over the tick grid.
    """
    grid = TickGrid(start, end, step)
    return ticks_from_buckets(spark, bucket_counts(jobs, grid), grid)


def sync_jobs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sync_jobs(read_table(spark, source_dir, "jobs"))


def recent_jobs_job(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, hours: float = 24) -> DataFrame:
    return recent_jobs(read_table(spark, source_dir, "jobs"), as_of, hours)


def running_jobs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return running_jobs(read_table(spark, source_dir, "jobs", ("status",)))


def job_outcome_counts_job(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return job_outcome_counts(read_table(spark, source_dir, "jobs", ("status", "created_at", "updated_at")), as_of)


def status_vocabulary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return status_vocabulary(read_table(spark, source_dir, "connections", ("status",)),
                             read_table(spark, source_dir, "jobs", ("status",)))


def orphan_sync_jobs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return orphan_sync_jobs(read_table(spark, source_dir, "jobs"), read_table(spark, source_dir, "connections"))


def failure_rate_by_connection_job(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return failure_rate_by_connection(read_table(spark, source_dir, "jobs"), as_of)


def actor_blast_radius_job(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return actor_blast_radius(read_table(spark, source_dir, "actors"), read_table(spark, source_dir, "connections"),
                              read_table(spark, source_dir, "jobs"), as_of)


def watchlist_overview_job(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return watchlist_overview(read_table(spark, source_dir, "watchlist"),
                              read_table(spark, source_dir, "connections"),
                              read_table(spark, source_dir, "jobs"), as_of)


def job_count_history_job(spark: SparkSession, source_dir: str, start="2024-02-28 18:00:00",
                          end=DEFAULT_AS_OF, step=3600) -> DataFrame:
    return job_count_history(spark, read_table(spark, source_dir, "jobs", ("status", "created_at", "updated_at")),
                             start, end, step)
