"""Structured Streaming jobs over the exporter and metadata tables.

Every stream reads Parquet files with a declared schema, in file order, and writes
through ``foreachBatch`` into a ``CommittedTable`` keyed by the micro-batch id. A batch
that is replayed after a failure finds its id already committed and is skipped, and a
restarted query resumes from its checkpoint, so results have neither gaps nor
duplicates. Checkpoints and tables live under the shared checkpoint folder.

Late rows are never dropped: where a result depends on order (health, alerts, per-tick
counts), a batch recomputes the keys it touches from the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from syncscope.functions.series import sorted_pairs
from syncscope.functions.columns import utc_date
from syncscope.operators.alerts import alert_history
from syncscope.operators.health import collection_health
from syncscope.operators.jobs import DEFAULT_AS_OF, HISTORY_COUNTS, TickGrid, bucket_counts, ticks_from_buckets
from syncscope.operators.samples import keyed_samples
from syncscope.plans.storage import CommittedTable, work_dir
from syncscope.sources.tables import SCHEMAS, is_single_file, read_table, table_path


def read_stream(spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A table's Parquet files as a stream, in file order, with the declared schema."""
    path = source_dir.rstrip("/")
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stored = table_path(path, table)
    if is_single_file(stored):
        return reader.option("pathGlobFilter", f"{table}.parquet").parquet(path)
    return reader.parquet(stored)


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


# ----------------------------------------------------------------- sample history ingest

def _store_samples(spark: SparkSession, table: CommittedTable, batch: DataFrame, batch_id: int) -> list:
    """Append the samples of a batch that aren't stored yet; returns the UTC dates that the batch touches."""
    rows = keyed_samples(batch, keep_map=True).select(
        "instance", "cycle_id", "series", "metric", sorted_pairs("label_map").alias("labels"), "value", "ts",
        utc_date("ts").alias("date"))
    rows = rows.dropDuplicates(["instance", "cycle_id", "series"])
    dates = [r[0] for r in rows.select("date").distinct().collect()]
    stored = table.read(spark)
    if stored is not None:
        existing = stored.where(F.col("date").isin(dates)).select("instance", "cycle_id", "series")
        rows = rows.join(existing, ["instance", "cycle_id", "series"], "left_anti")
    table.write(spark, rows, batch_id, partition_by=["date"])
    return dates


def ingest_sample_history(spark: SparkSession, stream: DataFrame, table_dir: str, checkpoint: str,
                          available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Append distinct (instance, cycle_id, series) samples to a history table partitioned
    by the UTC date of ts. Repeats within a batch and rows already stored are dropped; late
    rows are kept however late they are."""
    table = CommittedTable(table_dir, mode="append")
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: _store_samples(spark, table, batch, batch_id) and None) \
                   .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return _run(writer.start(), wait)


def sample_history_ingest_job(spark: SparkSession, source_dir: str, work: str | None = None) -> DataFrame:
    work = work or work_dir(spark, "sample-history")
    ingest_sample_history(spark, read_stream(spark, source_dir, "metric_samples"), f"{work}/history",
                          f"{work}/checkpoint")
    return CommittedTable(f"{work}/history").read(spark).select(
        "instance", "cycle_id", "series", "metric", "labels", "value", "ts")


# ----------------------------------------------------------------- daily rollup

def daily_rollup(history: DataFrame) -> DataFrame:
    """Distinct stored samples as one row per instance, series and UTC date."""
    number = F.when(~F.isnan("value"), F.col("value"))
    return history.groupBy("instance", "series", F.col("date").alias("day")).agg(
        F.first("metric").alias("metric"), F.count(F.lit(1)).alias("samples"), F.min(number).alias("min_value"),
        F.max(number).alias("max_value"), F.avg(number).alias("mean_value"),
        F.max(F.struct("ts", "cycle_id", "value")).getField("value").alias("last_value"))


class SampleRollup:
    """One row per series and day, kept up as samples arrive and written anew only for days that a batch touches.

    The distinct samples are stored first. Then the batch's days are condensed from all their stored samples, so
    late samples correct their day and repeats change nothing. A day's rows are those of its last batch, in a folder of
    its own, so raw samples of old days can be removed once no more are expected.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self.samples, self.days = CommittedTable(f"{self.path}/samples"), CommittedTable(f"{self.path}/days")

    def merge(self, spark: SparkSession, batch: DataFrame, batch_id: int) -> None:
        dates = _store_samples(spark, self.samples, batch, batch_id)
        touched = self.samples.read(spark).where(F.col("date").isin(dates))
        self.days.write(spark, daily_rollup(touched).withColumn("batch", F.lit(batch_id).cast("long")), batch_id, partition_by=["day", "batch"])

    def start(self, spark: SparkSession, stream: DataFrame, available_now: bool = True, wait: bool = True) -> StreamingQuery:
        writer = stream.writeStream.foreachBatch(lambda batch, batch_id: self.merge(spark, batch, batch_id)) \
                       .option("checkpointLocation", f"{self.path}/checkpoint")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return _run(writer.start(), wait)

    def read(self, spark: SparkSession) -> DataFrame:
        rows = self.days.read(spark)
        last = rows.groupBy("day").agg(F.max("batch").alias("batch"))
        return rows.join(last, ["day", "batch"], "left_semi").select(
            "instance", "series", "day", "metric", "samples", "min_value", "max_value", "mean_value", "last_value")


def history_rollup_job(spark: SparkSession, source_dir: str, work: str | None = None) -> DataFrame:
    rollup = SampleRollup(work or work_dir(spark, "rollup"))
    rollup.start(spark, read_stream(spark, source_dir, "metric_samples"))
    return rollup.read(spark)


# ----------------------------------------------------------------- latest value per series

def maintain_latest_samples(spark: SparkSession, stream: DataFrame, table_dir: str, checkpoint: str,
                            available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Keep the newest sample (largest ts, then cycle_id) of every series per instance.

    A streaming aggregate holds one maximum per series in the state store and emits the
    series each batch changed; those are merged into the table with the same maximum, so
    exact repeats and stale late rows change nothing and a replay is harmless.
    """
    table = CommittedTable(table_dir, mode="replace")
    keyed = keyed_samples(stream, distinct=False)
    latest = keyed.groupBy("instance", "series").agg(F.max(F.struct("ts", "cycle_id", "value")).alias("s"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        updates = batch.select("instance", "series", "s")
        stored = table.read(spark)
        if stored is not None:
            updates = (stored.select("instance", "series", F.struct("ts", "cycle_id", "value").alias("s"))
                       .unionByName(updates).groupBy("instance", "series").agg(F.max("s").alias("s")))
        table.write(spark, updates.select("instance", "series", "s.value", "s.ts", "s.cycle_id"), batch_id)

    writer = latest.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return _run(writer.start(), wait)


def sample_latest_stream_job(spark: SparkSession, source_dir: str, work: str | None = None) -> DataFrame:
    work = work or work_dir(spark, "sample-latest")
    maintain_latest_samples(spark, read_stream(spark, source_dir, "metric_samples"), f"{work}/latest",
                            f"{work}/checkpoint")
    return CommittedTable(f"{work}/latest", mode="replace").read(spark)


# ----------------------------------------------------------------- exporter health

def maintain_cycle_health(spark: SparkSession, stream: DataFrame, work: str, available_now: bool = True,
                          wait: bool = True) -> StreamingQuery:
    """Health per cycle from the collection log as a stream.

    Cycles are stored as they arrive; each batch recomputes health for the instances it
    touched from their stored cycles (so a late cycle corrects the rows after it) and
    keeps the other instances' rows.
    """
    log = CommittedTable(f"{work}/cycles", mode="append")
    health = CommittedTable(f"{work}/health", mode="replace")

    def merge(batch: DataFrame, batch_id: int) -> None:
        log.write(spark, batch, batch_id)
        touched = batch.select("instance").distinct()
        cycles = log.read(spark).dropDuplicates(["cycle_id"])
        fresh = collection_health(cycles.join(touched, "instance", "left_semi"))
        old = health.read(spark)
        if old is not None:
            fresh = old.join(touched, "instance", "left_anti").unionByName(fresh)
        health.write(spark, fresh, batch_id)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", f"{work}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return _run(writer.start(), wait)


def cycle_health_stream_job(spark: SparkSession, source_dir: str, work: str | None = None) -> DataFrame:
    work = work or work_dir(spark, "cycle-health")
    maintain_cycle_health(spark, read_stream(spark, source_dir, "cycles"), work)
    return CommittedTable(f"{work}/health", mode="replace").read(spark)


# ----------------------------------------------------------------- alerts

def _as_events(cycles: DataFrame, samples: DataFrame) -> DataFrame:
    c = cycles.select(F.lit("cycle").alias("kind"), "cycle_id", "instance", "ts", "ok", "duration_seconds",
                      "error_class", F.lit(None).cast("string").alias("metric"),
                      F.lit(None).cast("string").alias("labels"), F.lit(None).cast("double").alias("value"))
    s = samples.select(F.lit("sample").alias("kind"), "cycle_id", "instance", "ts",
                       F.lit(None).cast("boolean").alias("ok"), F.lit(None).cast("double").alias("duration_seconds"),
                       F.lit(None).cast("string").alias("error_class"), "metric", "labels", "value")
    return c.unionByName(s)


FIRING = ("instance", "cycle_id", "ts", "rule_id", "series", "value")


def current_firings(changes: DataFrame) -> DataFrame:
    """The firings that hold after all changes (change: 1 for a firing, -1 for its withdrawal)."""
    return changes.groupBy(*FIRING).agg(F.sum("change").alias("n")).where("n > 0").drop("n")


def stream_alerts(spark: SparkSession, rules: DataFrame, cycles: DataFrame, samples: DataFrame, work: str,
                  available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Evaluate the rules as cycles and samples arrive, into a log of changes under ``work``/firings.

    Each firing is emitted once, with change 1. A late cycle or sample can alter what readers saw at
    later cycles; firings that no longer hold are then withdrawn by a row with change -1. A batch evaluates an
    instance only from its earliest new row on, with the cycle that was visible then.
    """
    log = CommittedTable(f"{work}/events", mode="append")
    emitted = CommittedTable(f"{work}/firings", mode="append")

    def merge(batch: DataFrame, batch_id: int) -> None:
        log.write(spark, batch, batch_id)
        since = batch.groupBy("instance").agg(F.min("ts").alias("since"))
        events = log.read(spark).join(since, "instance")
        visible = events.where(F.col("ok") & (F.col("ts") < F.col("since"))).groupBy("instance").agg(F.max("ts").alias("visible"))
        needed = events.join(visible, "instance", "left").where(F.col("ts") >= F.coalesce("visible", "since"))
        c = needed.where(F.col("kind") == "cycle").dropDuplicates(["cycle_id"])
        firing = alert_history(rules, c, needed.where(F.col("kind") == "sample")).join(since, "instance") \
            .where(F.col("ts") >= F.col("since")).select(*FIRING).distinct().withColumn("change", F.lit(1))
        done = emitted.read(spark)
        if done is not None:
            before = current_firings(done.join(since, "instance").where(F.col("ts") >= F.col("since")))
            both = firing.unionByName(before.withColumn("change", F.lit(-1)))
            firing = both.groupBy(*FIRING).agg(F.sum("change").cast("int").alias("change")).where("change != 0")
        emitted.write(spark, firing, batch_id)

    writer = _as_events(cycles, samples).writeStream.foreachBatch(merge) \
        .option("checkpointLocation", f"{work}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return _run(writer.start(), wait)


def alert_stream_job(spark: SparkSession, source_dir: str, work: str | None = None) -> DataFrame:
    work = work or work_dir(spark, "alerts")
    stream_alerts(spark, read_table(spark, source_dir, "alert_rules"), read_stream(spark, source_dir, "cycles"),
                  read_stream(spark, source_dir, "metric_samples"), work)
    return current_firings(CommittedTable(f"{work}/firings").read(spark))


# ----------------------------------------------------------------- per-tick job counts

def maintain_job_count_history(spark: SparkSession, jobs: DataFrame, work: str, start="2024-02-28 18:00:00",
                               end=DEFAULT_AS_OF, step=3600, available_now: bool = True,
                               wait: bool = True) -> StreamingQuery:
    """Per-bucket outcome counts as a streaming aggregate (state: one row per bucket of
    the grid), upserted into a bucket table; ticks are summed from that table. Late jobs
    simply update their bucket."""
    grid = TickGrid(start, end, step)
    table = CommittedTable(f"{work}/buckets", mode="replace")
    counts = bucket_counts(jobs, grid)

    def merge(batch: DataFrame, batch_id: int) -> None:
        updates = batch.select("idx", "f", "s", "c")
        stored = table.read(spark)
        if stored is not None:
            updates = stored.join(updates.select("idx"), "idx", "left_anti").unionByName(updates)
        table.write(spark, updates, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation",
                                                                                f"{work}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return _run(writer.start(), wait)


def job_count_history_stream_job(spark: SparkSession, source_dir: str, start="2024-02-28 18:00:00",
                                 end=DEFAULT_AS_OF, step=3600, work: str | None = None) -> DataFrame:
    work = work or work_dir(spark, "job-counts")
    maintain_job_count_history(spark, read_stream(spark, source_dir, "jobs"), work, start, end, step)
    buckets = CommittedTable(f"{work}/buckets", mode="replace").read(spark)
    if buckets is None:
        buckets = spark.createDataFrame([], "idx bigint, f bigint, s bigint, c bigint")
    return ticks_from_buckets(spark, buckets, TickGrid(start, end, step)).select("tick", *HISTORY_COUNTS)
