"""Incremental maintenance of the latest-sync table.

Jobs and attempts arrive in batches (a job may come before or after its attempts);
connections and actors are read whole. Stored state, all committed per batch:

* ``runs``: every sync job and attempt seen so far, appended per batch;
* ``winners``: the winning run per config_id (NULL is one key), replaced per batch.

A batch recomputes winners only for the config_ids it touches: those of its sync jobs
and those owning its attempts. Because a job's lone candidate disappears once its
attempts arrive, a winner can move backwards, so the touched keys are recomputed from
the stored runs rather than combined with the old winner. Untouched keys keep their
row. Committing a batch number twice is a no-op, and a restart resumes after the last
committed batch. The report is shaped from the winners exactly as the full
last-sync report is, so after every batch it equals a full recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncscope.functions.columns import is_sync_job
from syncscope.operators.last_sync import last_sync_from_winners, latest_runs
from syncscope.plans.storage import CommittedTable, work_dir
from syncscope.sources.tables import read_table

JOB_FIELDS = ("id", "config_id", "scope", "config_type", "status", "created_at", "updated_at")
ATTEMPT_FIELDS = ("id", "job_id", "created_at", "updated_at", "output")


class LastSyncState:
    def __init__(self, path: str):
        self.jobs = CommittedTable(f"{path.rstrip('/')}/jobs", mode="append")
        self.attempts = CommittedTable(f"{path.rstrip('/')}/attempts", mode="append")
        self.winners = CommittedTable(f"{path.rstrip('/')}/winners", mode="replace")

    def last_batch(self, spark: SparkSession) -> int | None:
        return self.winners.last_batch(spark)

    def merge(self, spark: SparkSession, batch: int, jobs: DataFrame, attempts: DataFrame) -> bool:
        """Merge one batch; returns False when it was already merged."""
        last = self.last_batch(spark)
        if last is not None and batch <= last:
            return False
        self.jobs.write(spark, jobs.where(is_sync_job("scope", "config_type")).select(*JOB_FIELDS), batch)
        self.attempts.write(spark, attempts.select(*ATTEMPT_FIELDS), batch)
        all_jobs, all_attempts = self.jobs.read(spark), self.attempts.read(spark)
        touched_jobs = jobs.where(is_sync_job("scope", "config_type")).select("config_id")
        owners = all_jobs.join(attempts.select(F.col("job_id").alias("id")).distinct(), "id", "left_semi") \
                         .select("config_id")
        touched = touched_jobs.unionByName(owners).distinct()
        touched_null = touched.where(F.col("config_id").isNull()).limit(1).count() > 0
        scoped_jobs = all_jobs.join(touched, "config_id", "left_semi")
        if touched_null:
            scoped_jobs = scoped_jobs.unionByName(all_jobs.where(F.col("config_id").isNull()))
        fresh = latest_runs(scoped_jobs, all_attempts)
        old = self.winners.read(spark)
        if old is not None:
            kept = old.join(touched, "config_id", "left_anti")
            if touched_null:
                kept = kept.where(F.col("config_id").isNotNull())
            fresh = kept.unionByName(fresh)
        self.winners.write(spark, fresh, batch)
        return True

    def report(self, spark: SparkSession, connections: DataFrame, actors: DataFrame) -> DataFrame | None:
        winners = self.winners.read(spark)
        return None if winners is None else last_sync_from_winners(winners, connections, actors)


def id_cuts(df: DataFrame, batches: int) -> list[float]:
    """Id boundaries that cut a table into ``batches`` contiguous id ranges of similar size."""
    if batches <= 1:
        return []
    probs = [i / batches for i in range(1, batches)]
    return df.approxQuantile("id", probs, 0.001)


def id_slice(df: DataFrame, cuts: list[float], b: int) -> DataFrame:
    cond = F.lit(True)
    if b > 0:
        cond = cond & (F.col("id") > F.lit(cuts[b - 1]))
    if b < len(cuts):
        cond = cond & (F.col("id") <= F.lit(cuts[b]))
    return df.where(cond)


def last_sync_upsert_job(spark: SparkSession, source_dir: str, batches: int = 4,
                         state_dir: str | None = None) -> DataFrame:
    """Cut jobs and attempts into ``batches`` contiguous id ranges (each table on its own
    boundaries, so a job may arrive before or after its attempts), merge them one by one,
    and return the maintained table after the last batch."""
    state = LastSyncState(state_dir or work_dir(spark, "last-sync"))
    jobs = read_table(spark, source_dir, "jobs", JOB_FIELDS)
    attempts = read_table(spark, source_dir, "attempts", ATTEMPT_FIELDS)
    job_cuts, attempt_cuts = id_cuts(jobs, batches), id_cuts(attempts, batches)
    for b in range(batches):
        state.merge(spark, b, id_slice(jobs, job_cuts, b), id_slice(attempts, attempt_cuts, b))
    return state.report(spark, read_table(spark, source_dir, "connections"),
                        read_table(spark, source_dir, "actors", ("id", "name")))
