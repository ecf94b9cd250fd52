"""Sync duration monitors: a fixed-rule regression check and a learned baseline.

Both reduce attempts to one duration per sync job first (the job's last attempt, with a
partial aggregate on the job id), so later steps work on jobs, not attempts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from syncscope.functions.columns import duration_seconds, is_sync_job
from syncscope.operators.attempts import ATTEMPT_COLUMNS, JOB_COLUMNS
from syncscope.sources.tables import read_table


def sync_job_durations(jobs: DataFrame, attempts: DataFrame) -> DataFrame:
    """One row per sync job: config_id, job_id, finish time and duration of its last attempt.

    The last attempt has the largest finish (NULL lowest), then the larger attempt id.
    Jobs without attempts use their own times; missing attempt times fall back to the job.
    """
    sync = jobs.where(is_sync_job("scope", "config_type")).select(
        F.col("id").alias("job_id"), "config_id", F.col("created_at").alias("j_created"),
        F.col("updated_at").alias("j_updated"))
    last = (attempts.select("job_id", "id", "created_at", "updated_at")
                    .groupBy("job_id")
                    .agg(F.max(F.struct("updated_at", "id", "created_at")).alias("__a")))
    joined = sync.join(last, "job_id", "left")
    started = F.coalesce(F.col("__a.created_at"), F.col("j_created"))
    finished = F.coalesce(F.col("__a.updated_at"), F.col("j_updated"))
    return joined.select("config_id", "job_id", finished.alias("finished_at"),
                         duration_seconds(started, finished).alias("duration"))


def duration_regression(watchlist: DataFrame, jobs: DataFrame, attempts: DataFrame, n: int = 5,
                        factor: float = 2.0) -> DataFrame:
    """Watchlisted connections whose latest sync took more than ``factor`` times the mean of
    the ``n`` syncs before it (by job id); only finished jobs count."""
    watched = watchlist.select(F.col("connection_id").alias("config_id")).distinct()
    per_job = (sync_job_durations(jobs.join(watched, "config_id", "left_semi"), attempts)
               .where(F.col("finished_at").isNotNull()))
    w = Window.partitionBy("config_id").orderBy(F.col("job_id").desc())
    recent = per_job.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= int(n) + 1)
    agg = recent.groupBy("config_id").agg(
        F.max(F.when(F.col("__r") == 1, F.col("job_id"))).alias("latest_job_id"),
        F.max(F.when(F.col("__r") == 1, F.col("duration"))).alias("latest_duration"),
        F.avg(F.when(F.col("__r") > 1, F.col("duration"))).alias("baseline"),
        F.count(F.when(F.col("__r") > 1, F.lit(1))).alias("previous_jobs"),
    )
    regressed = (F.col("previous_jobs") == int(n)) & (F.col("latest_duration") > F.lit(float(factor)) * F.col("baseline"))
    return agg.select(F.col("config_id").alias("connection_id"), "latest_job_id", "latest_duration", "baseline",
                      F.col("previous_jobs").cast("bigint"), F.coalesce(regressed, F.lit(False)).alias("regressed"))


def learned_duration_baseline(jobs: DataFrame, attempts: DataFrame, min_history: int = 10,
                              accuracy: int = 10_000) -> DataFrame:
    """Learn each connection's normal sync duration and score its latest sync.

    The model is the empirical distribution of the connection's earlier finished sync
    durations, summarised by approximate quantiles (a mergeable sketch, so a hot
    connection costs one bounded buffer). The latest sync is scored by where it falls:
    ``score = (latest - median) / max(p90 - p10, 1 s)``, and ``anomalous`` is true when
    it lies above the learned p99 with at least ``min_history`` earlier syncs. No factor
    or threshold is fixed per connection; the bands come from its own history.
    """
    per_job = sync_job_durations(jobs, attempts).where(F.col("finished_at").isNotNull())
    latest = per_job.groupBy("config_id").agg(F.max(F.struct("job_id", "duration")).alias("__l"))
    marks = latest.select(F.col("config_id").alias("__cid"), F.col("__l.job_id").alias("__latest_id"))
    history = per_job.join(marks, per_job["config_id"].eqNullSafe(marks["__cid"])) \
                     .where(F.col("job_id") < F.col("__latest_id"))
    q = F.percentile_approx("duration", [0.1, 0.5, 0.9, 0.99], accuracy)
    model = history.groupBy("config_id").agg(F.count(F.lit(1)).alias("history_jobs"), q.alias("__q"),
                                             F.avg("duration").alias("mean_duration"))
    model = model.withColumnRenamed("config_id", "__mid")
    out = latest.join(model, latest["config_id"].eqNullSafe(model["__mid"]), "left")
    spread = F.greatest(F.col("__q")[2] - F.col("__q")[0], F.lit(1.0))
    score = (F.col("__l.duration") - F.col("__q")[1]) / spread
    return out.select(
        F.col("config_id").alias("connection_id"),
        F.col("__l.job_id").alias("latest_job_id"),
        F.col("__l.duration").alias("latest_duration"),
        F.coalesce("history_jobs", F.lit(0)).cast("bigint").alias("history_jobs"),
        "mean_duration",
        F.col("__q")[1].alias("expected_duration"),
        F.col("__q")[0].alias("p10"), F.col("__q")[2].alias("p90"), F.col("__q")[3].alias("p99"),
        score.alias("score"),
        F.coalesce((F.col("history_jobs") >= int(min_history)) & (F.col("__l.duration") > F.col("__q")[3]),
                   F.lit(False)).alias("anomalous"),
    )


def duration_regression_job(spark: SparkSession, source_dir: str, n: int = 5, factor: float = 2.0) -> DataFrame:
    return duration_regression(read_table(spark, source_dir, "watchlist"),
                               read_table(spark, source_dir, "jobs", JOB_COLUMNS),
                               read_table(spark, source_dir, "attempts", ATTEMPT_COLUMNS), n, factor)


def learned_duration_baseline_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return learned_duration_baseline(read_table(spark, source_dir, "jobs", JOB_COLUMNS),
                                     read_table(spark, source_dir, "attempts", ATTEMPT_COLUMNS))
