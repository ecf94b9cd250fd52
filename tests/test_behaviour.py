"""Hand-built inputs with odd rows: ties, NULL keys, tombstones, dirty JSON and
collisions, checked against values worked out by hand or by a brute-force version."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from syncscope.functions.names import normalize_prefix
from syncscope.operators import health, jobs as J, samples as S
from syncscope.operators.attempts import attempt_stats
from syncscope.operators.connections import connection_inventory
from syncscope.sources.tables import SCHEMAS
from syncscope.streaming import streams


def T(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)


def stats(a, b, c, d):
    return ('{"sync":{"standardSyncOutput":{"totalStats":{"recordsCommitted":%s,"recordsEmitted":%s,'
            '"bytesCommitted":%s,"bytesEmitted":%s}}}}' % (a, b, c, d))


AS_OF = "2024-01-02 12:00:00"


@pytest.fixture(scope="module")
def golden(spark):
    actors = spark.createDataFrame([("a1", "orders-db"), ("a2", "warehouse"), ("a3", "")], "id string, name string")
    connections = spark.createDataFrame([
        ("c1", "Orders", "a1", "a2", "ACTIVE", False),
        ("c2", "", "a3", "a9", "inactive", None),
        ("c3", None, None, "a2", None, False),
        ("c4", "Old", "a1", "a2", "deprecated", True),
    ], "id string, name string, source_id string, destination_id string, status string, tombstone boolean")
    jobs = spark.createDataFrame([
        (1, "c1", "sync", "sync", "FAILED", T("2024-01-02 10:00:00"), T("2024-01-02 11:00:00")),
        (2, "c1", "sync", "sync", "succeeded", T("2024-01-02 11:10:00"), T("2024-01-02 11:30:00")),
        (3, "c2", "SYNC", "sync", "running", T("2024-01-02 11:50:00"), None),
        (4, "c4", "sync", "sync", "failed", T("2024-01-01 11:00:00"), T("2024-01-01 12:00:00")),
        (5, "c9", "sync", "sync", "cancelled", T("2024-01-02 08:00:00"), T("2024-01-02 09:00:00")),
        (6, "c1", "sync", "reset", "failed", T("2024-01-02 12:30:00"), None),
        (7, None, "sync", "sync", "pending", T("2024-01-02 07:00:00"), T("2024-01-02 07:01:00")),
        (8, "c3", "sync", "sync", "succeeded", T("2024-01-01 11:00:00"), T("2024-01-01 11:59:59.999999")),
        (9, "c3", "sync", "sync", "incomplete", T("2024-01-01 11:30:00"), T("2024-01-01 11:59:59.999999")),
        (10, "c2", "sync", "sync", "succeeded", T("2024-01-01 06:00:00"), T("2024-01-01 06:02:00")),
    ], "id bigint, config_id string, scope string, config_type string, status string, created_at timestamp, "
       "updated_at timestamp")
    attempts = spark.createDataFrame([
        (101, 1, T("2024-01-02 10:00:00"), T("2024-01-02 11:00:00"), stats(1, 2, 3, 4)),
        (102, 2, T("2024-01-02 11:10:00"), T("2024-01-02 11:15:00"), stats(5, 6, 7, 8)),
        (103, 2, T("2024-01-02 11:20:00"), T("2024-01-02 11:21:30.5"), stats(90, '"100"', 9000, 10000)),
        (103, 2, T("2024-01-02 11:20:00"), T("2024-01-02 11:21:30.5"), stats(90, '"100"', 9000, 10000)),
        (104, 4, T("2024-01-01 11:00:00"), T("2024-01-01 12:00:00"), stats(1, 1, 1, 1)),
        (105, 5, T("2024-01-02 08:30:00"), T("2024-01-02 08:20:00"), '{"sync":{}}'),
    ], "id bigint, job_id bigint, created_at timestamp, updated_at timestamp, output string")
    return jobs, attempts, connections, actors


def test_counts(golden):
    jobs = golden[0]
    assert J.running_jobs(jobs).first()[0] == 3
    assert tuple(J.job_outcome_counts(jobs, AS_OF).first()) == (2, 3, 1, 1)


def test_empty_counts_are_zero(spark, golden):
    empty = golden[0].limit(0)
    assert tuple(J.job_counts(empty, AS_OF).first()) == (0, 0, 0, 0, 0)


def test_inventory_names_live_connections(golden):
    _, _, connections, actors = golden
    rows = {tuple(r) for r in connection_inventory(connections, actors).collect()}
    assert rows == {("c1", "Orders", "orders-db", "warehouse", "active"), ("c2", "c2", "unknown", "unknown", "inactive"),
                    ("c3", "c3", "unknown", "warehouse", "unknown")}


def test_lenient_stats(spark):
    # made-up documents with duplicate keys, exponents, JSON null and truncation
    rows = [(1, '{"sync":{"standardSyncOutput":{"totalStats":{"recordsCommitted":0,"recordsCommitted":7,'
                '"recordsEmitted":1.5e3,"bytesCommitted":null,"bytesEmitted":"n/a"}}}}'),
            (2, '{"sync":{"standardSyncOutput":{"totalStats":{"recordsCommitted":1'),
            (3, None), (4, '{"sync":{}}')]
    df = spark.createDataFrame(rows, "id bigint, output string")
    got = {r.attempt_id: tuple(r)[1:] for r in attempt_stats(df).collect()}
    assert got[1] == (7.0, 1500.0, 0.0, None)
    assert got[2] == (None, None, None, None)
    assert got[3] == got[4] == (0.0, 0.0, 0.0, 0.0)


def test_prefix_rules():
    assert normalize_prefix(" My-App_ ") == "my_app"
    assert normalize_prefix("___") == "elt"
    with pytest.raises(ValueError):
        normalize_prefix("9x")


def test_health_ignores_file_order(spark, sf001):
    cycles = spark.read.parquet(os.path.join(sf001, "cycles.parquet"))
    a = health.collection_health(cycles).collect()
    b = health.collection_health(cycles.orderBy(F.rand(7))).collect()
    assert sorted(a) == sorted(b)


def test_streams_equal_batch(spark, sf001):
    batch = sorted(health.collection_health(spark.read.parquet(os.path.join(sf001, "cycles.parquet"))).collect())
    streamed = sorted(streams.cycle_health_stream_job(spark, sf001).select(
        "instance", "cycle_id", "ts", "exporter_up", "last_success_timestamp_seconds",
        "last_collection_duration_seconds").collect())
    assert batch == streamed
    jch = sorted(J.job_count_history(spark, spark.read.schema(SCHEMAS["jobs"]).parquet(
        os.path.join(sf001, "jobs.parquet"))).collect())
    assert jch == sorted(streams.job_count_history_stream_job(spark, sf001).collect())


def test_series_churn_brute_force(spark, sf001):
    samples = spark.read.parquet(os.path.join(sf001, "metric_samples.parquet"))
    churn = {(r.instance, r.cycle_id): (r.added, r.removed, r.kept) for r in S.series_churn(samples).collect()}
    keyed = S.keyed_samples(samples).select("instance", "cycle_id", "ts", "series").collect()
    sets, order = {}, {}
    for r in keyed:
        sets.setdefault((r.instance, r.cycle_id), set()).add(r.series)
        order.setdefault(r.instance, set()).add((r.ts, r.cycle_id))
    expected = {}
    for inst, cyc in order.items():
        seq = [c for _, c in sorted(cyc)]
        for prev, cur in zip(seq, seq[1:]):
            p, c = sets[(inst, prev)], sets[(inst, cur)]
            expected[(inst, cur)] = (len(c - p), len(p - c), len(c & p))
    assert churn == expected


def test_stale_series_meet_only_the_cycle_order(spark):
    rows = [("up", "{}", 1.0, 1), ("up", "{}", 2.0, 2), ("up", "{}", 3.0, 3), ("up", "{}", 4.0, 4),
            ("s", '{"a":"x"}', 5.0, 1), ("s", '{"a":"x"}', 5.0, 1), ("s", '{"a":"x"}', 6.0, 3),  # goes twice; the first time it is a repeat
            ("s", '{"a":"y"}', 7.0, 4)]  # nothing follows
    samples = spark.createDataFrame([(m, labels, v, T(f"2024-01-0{c}"), 10 - c, "i") for m, labels, v, c in rows],
                                    SCHEMAS["metric_samples"])
    gone = S.stale_series(samples)
    assert sorted(map(tuple, gone.collect())) == [("i", 6, 's{a="x"}', 7, 6.0), ("i", 8, 's{a="x"}', 9, 5.0)]
    # One join, with the order of cycles: joining samples with samples would hold a whole side in memory.
    assert gone._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


def test_snapshot_diff_brute_force(spark, sf001):
    samples = spark.read.parquet(os.path.join(sf001, "metric_samples.parquet"))
    cycles = {}
    for r in S.keyed_samples(samples).collect():
        cycles.setdefault(r.instance, {}).setdefault((r.ts, r.cycle_id), {})[r.series] = r.value
    expected = set()
    for instance, published in cycles.items():
        if len(published) < 2:
            continue
        old, new = (published[c] for c in sorted(published)[-2:])
        for series in old.keys() | new.keys():
            if series not in old or series not in new:
                expected.add((instance, series, "added" if series in new else "removed"))
            elif repr(old[series]) != repr(new[series]):
                expected.add((instance, series, "changed"))
    assert expected
    assert {(r.instance, r.series, r.change) for r in S.snapshot_diff(samples).collect()} == expected
