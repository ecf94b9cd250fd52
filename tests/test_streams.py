"""Streams over late and repeated rows in several batches, with a restart before each, against the batch reports."""

import datetime as dt
import math
import os
from collections import defaultdict

from pyspark.sql import functions as F

from syncscope.operators.alerts import alert_history_job
from syncscope.operators.samples import keyed_samples
from syncscope.plans.storage import CommittedTable
from syncscope.sources.tables import SCHEMAS, read_table
from syncscope.streaming.streams import SampleRollup, current_firings, read_stream, stream_alerts


def add_part(df, folder, part, parts=3):
    """Write the rows of one part, dealt at random, as a new file of a table; the next part repeats some of them."""
    chosen = F.pmod(F.xxhash64(*df.columns), F.lit(parts * 5))
    df.where((chosen % parts == part) | (chosen == part - 1)).coalesce(1).write.mode("append").parquet(folder)


def text(rows):
    return sorted(repr(tuple(r)) for r in rows)


def test_a_late_cycle_withdraws_an_alert_that_was_emitted(spark, tmp_path):
    source, work = str(tmp_path / "source"), str(tmp_path / "work")
    at = [dt.datetime(2024, 1, 1, 0, minute, tzinfo=dt.timezone.utc) for minute in range(4)]
    rules = spark.createDataFrame([(7, "many failures", "m", ">", 5.0, "info")], SCHEMAS["alert_rules"])
    emitted = []
    for cycles, values in (([(1, True), (3, False)], [(1, 9.0)]), ([(2, True)], [(2, 1.0)])):
        spark.createDataFrame([(c, "a", at[c], ok, 1.0, None) for c, ok in cycles], SCHEMAS["cycles"]).write.mode("append").parquet(f"{source}/cycles")
        spark.createDataFrame([("m", "{}", v, at[c], c, "a") for c, v in values], SCHEMAS["metric_samples"]).write.mode("append") \
             .parquet(f"{source}/metric_samples")
        stream_alerts(spark, rules, read_stream(spark, source, "cycles"), read_stream(spark, source, "metric_samples"), work)
        changes = CommittedTable(f"{work}/firings").read(spark)
        emitted.append(sorted((r.cycle_id, r.value, r.change) for r in changes.collect()))
    assert emitted == [[(1, 9.0, 1), (3, 9.0, 1)], [(1, 9.0, 1), (3, 9.0, -1), (3, 9.0, 1)]]
    assert [r.cycle_id for r in current_firings(changes).collect()] == [1]


def test_alerts_over_late_rows_end_as_the_full_history(spark, odd_dir, tmp_path):
    source, work = str(tmp_path / "source"), str(tmp_path / "work")
    tables = {t: read_table(spark, odd_dir, t) for t in ("cycles", "metric_samples")}
    for part in range(3):
        for name, df in tables.items():
            add_part(df, f"{source}/{name}", part)
        stream_alerts(spark, read_table(spark, odd_dir, "alert_rules"), read_stream(spark, source, "cycles"),
                      read_stream(spark, source, "metric_samples"), work)
    changes = CommittedTable(f"{work}/firings").read(spark)
    assert changes.where("abs(change) != 1").count() == 0
    assert text(current_firings(changes).collect()) == text(alert_history_job(spark, odd_dir).collect())


def test_rollup_corrects_days_when_samples_come_late(spark, odd_dir, tmp_path):
    samples, source = read_table(spark, odd_dir, "metric_samples"), str(tmp_path / "source")
    samples = samples.unionByName(samples.limit(40).withColumn("value", F.lit(float("nan"))).withColumn("cycle_id", F.col("cycle_id") + 10 ** 6))
    for part in range(3):
        add_part(samples, f"{source}/metric_samples", part)
        SampleRollup(str(tmp_path / "work")).start(spark, read_stream(spark, source, "metric_samples"))
    days = defaultdict(dict)
    for r in keyed_samples(samples).withColumn("us", F.unix_micros("ts")).collect():
        days[r.instance, r.series, r.us // 86_400_000_000][r.cycle_id] = (r.us, r.cycle_id, r.value)
    expected = []
    for key, found in days.items():
        numbers = [v for _, _, v in found.values() if not math.isnan(v)]
        mean = sum(numbers) / len(numbers) if numbers else None
        expected.append((*key, len(found), min(numbers, default=None), max(numbers, default=None), mean and float(f"{mean:.9g}"),
                         max(found.values(), key=lambda v: v[:2])[2]))
    got = SampleRollup(str(tmp_path / "work")).read(spark).select("instance", "series", F.unix_date("day"), "samples", "min_value", "max_value",
                                                                  "mean_value", "last_value").collect()
    assert text((*r[:6], r[6] and float(f"{r[6]:.9g}"), r[7]) for r in got) == text(expected)
    assert os.path.isdir(tmp_path / "work" / "days" / "data")
