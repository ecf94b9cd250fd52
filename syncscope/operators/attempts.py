"""Attempts: pairing runs with their tries, durations and volumes.

``attempts`` holds 0..n tries per job; about 0.5% of rows are exact repeats (rows equal
in id are copies). Deduplication is folded into the join with jobs where possible: the
join is hash-partitioned on the job id, and copies share their job id, so dropping
duplicates on (job id, attempt id) reuses that partitioning instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncscope.functions.columns import duration_seconds
from syncscope.functions.stats import STAT_COLUMNS, output_is_valid, with_stats
from syncscope.sources.tables import read_table

JOB_COLUMNS = ("id", "config_id", "scope", "config_type", "status", "created_at", "updated_at")
ATTEMPT_COLUMNS = ("id", "job_id", "created_at", "updated_at", "output")


def _attempt_side(attempts: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    return attempts.select(
        F.col("id").alias("attempt_id"), F.col("job_id").alias("__a_job_id"),
        F.col("created_at").alias("__a_created"), F.col("updated_at").alias("__a_updated"), *carried,
    )


def _job_side(jobs: DataFrame) -> DataFrame:
    return jobs.select(
        F.col("id").alias("job_id"), "config_id", F.col("status").alias("job_status"),
        F.col("created_at").alias("__j_created"), F.col("updated_at").alias("__j_updated"),
    )


def run_candidates(jobs: DataFrame, attempts: DataFrame, distinct: bool = True,
                   carried: tuple[str, ...] = ("output",), job_times: bool = False) -> DataFrame:
    """One row per job and attempt, or the job alone when it has none.

    ``started_at`` is the attempt's creation, else the job's; ``finished_at`` the attempt's
    last update, else the job's; each falls back on its own. Exact repeat attempts count
    once when ``distinct``; callers that only rank candidates may skip it, since a copy
    never changes a maximum. ``carried`` names the attempt columns to keep. The join shuffles
    them, so leave out ``output`` or parse it before. With ``job_times`` the job's own times
    are added as job_created_at and job_updated_at.
    """
    j, a = _job_side(jobs), _attempt_side(attempts, carried)
    joined = j.join(a, F.col("job_id") == F.col("__a_job_id"), "left")
    if distinct:
        joined = joined.dropDuplicates(["job_id", "attempt_id"])
    return joined.select(
        "job_id", "attempt_id", "config_id", "job_status",
        F.coalesce("__a_created", "__j_created").alias("started_at"),
        F.coalesce("__a_updated", "__j_updated").alias("finished_at"),
        *carried,
        *([F.col("__j_created").alias("job_created_at"), F.col("__j_updated").alias("job_updated_at")] if job_times else []),
    )


def job_attempts(jobs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Every job with each of its distinct attempts (attempt_id NULL when it has none)."""
    return run_candidates(jobs, attempts)


def attempt_durations(jobs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Duration of every distinct attempt in fractional seconds, never negative.

    Missing times fall back to the job's; an attempt of no existing job has no fallback.
    """
    a = _attempt_side(attempts)
    j = jobs.select(F.col("id").alias("__j_id"), F.col("created_at").alias("__j_created"),
                    F.col("updated_at").alias("__j_updated"))
    joined = a.join(j, F.col("__a_job_id") == F.col("__j_id"), "left").dropDuplicates(["__a_job_id", "attempt_id"])
    started = F.coalesce("__a_created", "__j_created")
    finished = F.coalesce("__a_updated", "__j_updated")
    return joined.select(
        "attempt_id", F.col("__a_job_id").alias("job_id"), started.alias("started_at"),
        finished.alias("finished_at"), duration_seconds(started, finished).alias("duration_seconds"),
    )


def attempt_stats(attempts: DataFrame) -> DataFrame:
    """The four totals of every distinct attempt, read leniently from its output.

    Invalid JSON gives NULL for all four; a non-numeric value gives NULL for that total. Outputs are parsed
    where they are read, so that only numbers are shuffled to drop exact repeats (rows equal in id).
    """
    parsed = with_stats(attempts.select("id", "output"))
    return parsed.select(F.col("id").alias("attempt_id"), *STAT_COLUMNS).dropDuplicates(["attempt_id"])


def invalid_attempt_outputs(attempts: DataFrame) -> DataFrame:
    """Attempts whose output would fail a strict read: invalid JSON or a non-numeric total.

    Outputs are checked first and only the (rare) failures are deduplicated.
    """
    checked = with_stats(attempts.select("id", "job_id", "output")).where(~output_is_valid())
    reason = F.when(~F.col("json_ok"), F.lit("invalid_json")).otherwise(F.lit("non_numeric_stat"))
    return (checked.select(F.col("id").alias("attempt_id"), "job_id", reason.alias("reason"), "output")
                   .dropDuplicates(["attempt_id"]))


def conform_attempts(attempts: DataFrame) -> DataFrame:
    """Distinct attempts with their four totals parsed and a ``valid`` flag.

    ``valid`` is false when the output is not JSON or holds a non-numeric total; then
    all four totals are NULL.
    """
    parsed = with_stats(attempts.select("id", "job_id", "attempt_number", "created_at", "updated_at", "output"))
    valid = output_is_valid()
    stats = [F.when(valid, F.col(c)).alias(c) for c in STAT_COLUMNS]
    return parsed.select(
        "id", "job_id", "attempt_number", F.col("created_at").alias("started_at"),
        F.col("updated_at").alias("finished_at"), *stats, valid.alias("valid"),
    ).dropDuplicates(["id"])


def rejected_attempts(attempts: DataFrame) -> DataFrame:
    """The distinct attempts that :func:`conform_attempts` marks invalid, with their raw output."""
    checked = with_stats(attempts.select("id", "job_id", "attempt_number", "output")).where(~output_is_valid())
    return checked.select("id", "job_id", "attempt_number", "output").dropDuplicates(["id"])


def job_attempts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return job_attempts(read_table(spark, source_dir, "jobs", JOB_COLUMNS),
                        read_table(spark, source_dir, "attempts", ATTEMPT_COLUMNS))


def attempt_durations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return attempt_durations(read_table(spark, source_dir, "jobs", JOB_COLUMNS),
                             read_table(spark, source_dir, "attempts", ATTEMPT_COLUMNS))


def attempt_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return attempt_stats(read_table(spark, source_dir, "attempts", ("id", "output")))


def invalid_attempt_outputs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return invalid_attempt_outputs(read_table(spark, source_dir, "attempts", ("id", "job_id", "output")))
