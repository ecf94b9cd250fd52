"""The long-running refresh: recompute and publish the data gauges at most once per interval.

A ``rate-micro-batch`` source emits one tick per trigger and the trigger interval
bounds the refresh rate; micro-batches never overlap, so a cycle never races another.
Each tick runs one collection cycle (``run_collection_cycle``): a failure is recorded in
the cycle log and the query keeps running, and the next trigger retries. The cycle id
comes from the tick's ``as_of``. That is the wall clock when a tick is first seen, stored by
batch before the cycle runs, so a tick replayed after a restart collects at the same time.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from syncscope.functions.columns import utc_instant
from syncscope.functions.names import normalize_prefix
from syncscope.operators.jobs import DEFAULT_AS_OF
from syncscope.plans.collection import published_snapshot, run_collection_cycle
from syncscope.plans.storage import CommittedTable, work_dir


def refresh_stream(spark: SparkSession, source_dir: str, output_dir: str, checkpoint: str, interval_s: int = 30,
                   prefix: str = "elt", instance: str = "spark", start_as_of=None,
                   available_now: bool = False) -> StreamingQuery:
    """Start the refresh. With ``start_as_of`` the k-th tick collects at
    ``start_as_of + k * interval`` (for backfills and tests); otherwise at the current time."""
    prefix = normalize_prefix(prefix)
    base = utc_instant(start_as_of) if start_as_of is not None else None
    ticks = CommittedTable(f"{output_dir.rstrip('/')}/ticks")

    def collect(batch: DataFrame, batch_id: int) -> None:
        if base is not None:
            as_of = base + timedelta(seconds=interval_s * batch_id)
        else:
            ticks.write(spark, spark.createDataFrame([(batch_id, datetime.now(timezone.utc))], "tick bigint, as_of timestamp"), batch_id)
            as_of = utc_instant(ticks.read(spark).where(F.col("tick") == batch_id).select(
                F.date_format(F.to_utc_timestamp("as_of", F.current_timezone()), "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0])
        run_collection_cycle(spark, source_dir, output_dir, as_of, prefix, instance)

    source = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    writer = source.writeStream.foreachBatch(collect).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{int(interval_s)} seconds")
    return writer.start()


def refresh_stream_job(spark: SparkSession, source_dir: str, runs: int = 2, interval_s: int = 30,
                       work: str | None = None) -> DataFrame:
    """Run ``runs`` refresh ticks as separate restarts of the same query (each restart
    resumes from the checkpoint) and return the snapshot the refresh published."""
    work = work or work_dir(spark, "refresh")
    for _ in range(runs):
        q = refresh_stream(spark, source_dir, f"{work}/out", f"{work}/checkpoint", interval_s,
                           start_as_of=DEFAULT_AS_OF, available_now=True)
        q.awaitTermination()
    return published_snapshot(spark, f"{work}/out")
