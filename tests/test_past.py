"""Reports on past times against plain Python versions, on the small table copy with odd rows."""

import datetime as dt
import json
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from syncscope.operators.failures import failure_causes, failure_causes_job
from syncscope.operators.freshness import data_freshness_job
from syncscope.operators.jobs import job_count_history
from syncscope.operators.running import running_history, running_history_job
from syncscope.plans.backfill import backfill_metrics, metrics_backfill_job
from syncscope.plans.versions import VersionHistory, metadata_versions_job
from syncscope.sources.tables import read_table

UTC = dt.timezone.utc


def rows_of(spark, folder, table):
    """Rows as dictionaries, with times as microseconds so that no time zone is involved."""
    df = read_table(spark, folder, table)
    return [r.asDict() for r in df.select(*[F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]).collect()]


def micros(df):
    return df.select(*[F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]).collect()


def us(text):
    return int(dt.datetime.fromisoformat(text).replace(tzinfo=UTC).timestamp()) * 1_000_000


def expected_running(attempts, low, high):
    hour, out = 3_600_000_000, []
    tries = {a["id"]: a for a in attempts}.values()
    ran = [(a["created_at"], a["updated_at"]) for a in tries if a["updated_at"] is not None and a["updated_at"] > a["created_at"]]
    for h in range(low, high, hour):
        near = [(a, b) for a, b in ran if a < h + hour and b > h]
        moments = sorted({h} | {a for a, _ in near if a >= h})
        peak, at = max((sum(a <= m < b for a, b in near), -m) for m in moments)
        total = sum(min(b, h + hour) - max(a, h) for a, b in near)
        unfinished = sum(a["updated_at"] is None and a["status"].lower() == "running" and a["created_at"] < h + hour for a in tries)
        out.append((h, peak, -at, pytest.approx(total / hour), unfinished))
    return out


def test_running_history_matches_a_count_at_every_moment(spark, odd_dir):
    got = sorted(tuple(r) for r in micros(running_history_job(spark, odd_dir, "2024-02-03 00:00:00", "2024-02-20 00:00:00")))
    assert got == expected_running(rows_of(spark, odd_dir, "attempts"), us("2024-02-03 00:00:00"), us("2024-02-20 00:00:00"))


def test_running_history_of_touching_and_endless_attempts(spark):
    t = lambda minute: dt.datetime(2024, 1, 1, 0, 0, tzinfo=UTC) + dt.timedelta(minutes=minute)
    rows = [(1, t(-90), t(30), "failed"), (2, t(30), t(60), "succeeded"), (3, t(45), t(45), "failed"), (4, t(50), t(40), "failed"),
            (5, t(-5), None, "RUNNING"), (6, t(70), None, "running"), (7, t(61), t(500), "failed"), (7, t(61), t(500), "failed")]
    attempts = spark.createDataFrame(rows, "id long, created_at timestamp, updated_at timestamp, status string")
    got = sorted(tuple(r) for r in micros(running_history(spark, attempts, "2024-01-01 00:00:00", "2024-01-01 02:00:00")))
    low, hour = us("2024-01-01 00:00:00"), 3_600_000_000
    assert got == [(low, 1, low, 1.0, 1), (low + hour, 1, low + hour + 60_000_000, pytest.approx(59 / 60), 2)]


def expected_versions(changes):
    items = defaultdict(dict)
    for c in sorted(changes, key=lambda c: c["change_id"]):
        items[c["entity"], c["entity_id"]][c["changed_at"]] = (c["name"], c["status"], c["tombstone"])
    out = set()
    for item, at in items.items():
        kept = [(t, at[t]) for i, t in enumerate(sorted(at)) if i == 0 or at[sorted(at)[i - 1]] != at[t]]
        for i, (t, state) in enumerate(kept):
            out.add((*item, i + 1, *state, t, kept[i + 1][0] if i + 1 < len(kept) else None))
    return out


def test_versions_equal_a_full_computation_after_every_batch(spark, odd_dir, tmp_path):
    changes = rows_of(spark, odd_dir, "metadata_changes")
    assert {tuple(r) for r in micros(metadata_versions_job(spark, odd_dir))} == expected_versions(changes)
    table = read_table(spark, odd_dir, "metadata_changes")
    seen = []
    for batch in range(3):  # dealt at random, so most changes come late
        part = F.pmod(F.xxhash64("change_id"), F.lit(3)) == batch
        history = VersionHistory(str(tmp_path))  # as after a restart
        assert history.merge(spark, batch, table.where(part))
        assert not history.merge(spark, batch, table.where(part))
        seen += [r.change_id for r in table.where(part).collect()]
        assert {tuple(r) for r in micros(history.read(spark))} == expected_versions([c for c in changes if c["change_id"] in set(seen)])


def test_backfill_uses_the_names_and_statuses_of_every_tick(spark, odd_dir, tmp_path):
    start, end = "2024-02-10 00:00:00", "2024-02-13 00:00:00"
    got = micros(metrics_backfill_job(spark, odd_dir, start, end, history_dir=str(tmp_path / "h")))
    changes, connections = rows_of(spark, odd_dir, "metadata_changes"), rows_of(spark, odd_dir, "connections")
    expected = set()
    for tick in range(us(start), us(end) + 1, 86_400_000_000):
        state = {}
        for c in sorted(changes, key=lambda c: (c["changed_at"], c["change_id"])):
            if c["changed_at"] <= tick:
                state[c["entity"], c["entity_id"]] = c
        for c in connections:
            now = state.get(("connection", c["id"]))
            if now is None or now["tombstone"]:
                continue
            names = [(state.get(("actor", c[f"{role}_id"])) or {}).get("name") or "unknown" for role in ("source", "destination")]
            expected.add((tick, "elt_connection_info", c["id"], (now["name"] or c["id"])[:200], names[0][:200], names[1][:200]))
            expected.add((tick, "elt_connection_status", c["id"], (now["status"] if now["status"] is not None else "unknown").lower()[:200]))
    found = set()
    for r in got:
        if r.metric == "elt_connection_info":
            found.add((r.ts, r.metric, *[r.labels[k] for k in ("connection_id", "connection_name", "source_name", "destination_name")]))
        elif r.metric == "elt_connection_status":
            found.add((r.ts, r.metric, r.labels["connection_id"], r.labels["status"]))
    assert found == expected and len({r.metric for r in got}) == 11
    assert len({(r.ts, r.series) for r in got}) == len(got)
    counts = {r.tick: r.failed_last_24h for r in micros(job_count_history(spark, read_table(spark, odd_dir, "jobs"), start, end, 3600))}
    assert all(r.value == counts[r.ts] for r in got if r.metric == "elt_sync_failed_last_24h")

    assert backfill_metrics(spark, odd_dir, str(tmp_path / "h"), start, end) == 0  # nothing is missing
    wider = micros(metrics_backfill_job(spark, odd_dir, "2024-02-09 12:00:00", end, 43_200, history_dir=str(tmp_path / "h")))
    assert {(r.ts, r.series, r.value) for r in got} < {(r.ts, r.series, r.value) for r in wider}
    assert len({(r.ts, r.series) for r in wider}) == len(wider) and len({r.ts for r in wider}) == 8


def expected_causes(jobs, attempts):
    owner, hits, owners = {j["id"]: j["config_id"] for j in jobs}, defaultdict(set), defaultdict(set)
    for a in {a["id"]: a for a in attempts if a["failure_summary"] is not None}.values():
        try:
            found = json.loads(a["failure_summary"])["failures"]
        except (ValueError, KeyError, TypeError):
            found = None
        for f in found if isinstance(found, list) and found else [{}]:
            texts = [f.get(k) if isinstance(f, dict) and isinstance(f.get(k), str) else "unknown"
                     for k in ("failureOrigin", "failureType", "externalMessage")]
            key = (a["created_at"] // 86_400_000_000, *texts[:2], re.sub("[0-9]+", "#", texts[2]))
            hits[key].add(a["id"])
            owners[key].add(owner.get(a["job_id"]))
    return {(*key, len(ids), len(owners[key] - {None})) for key, ids in hits.items()}


def causes_found(df):
    return {tuple(r) for r in df.select(F.unix_date("day"), "origin", "type", "pattern", "attempts", "connections").collect()}


def test_failure_causes_match_a_plain_count(spark, odd_dir):
    expected = expected_causes(rows_of(spark, odd_dir, "jobs"), rows_of(spark, odd_dir, "attempts"))
    assert causes_found(failure_causes_job(spark, odd_dir)) == expected and len(expected) > 20


def test_failure_causes_of_odd_documents(spark):
    # made-up summaries: broken, empty, repeated and wrongly typed
    summaries = ["{bad", "", "null", '{"failures":[]}', '{"failures":{}}', '{"failures":[5,null,{"failureOrigin":7,"failureType":"x"}]}', None,
                 '{"failures":[{"failureOrigin":"a","externalMessage":"t 10 of 20"},{"failureOrigin":"a","externalMessage":"t 1 of 2"}]}']
    attempts = [(i, i % 3, dt.datetime(2024, 1, 1, tzinfo=UTC), s) for i, s in enumerate(summaries)]
    jobs = [(0, "c"), (1, None)]
    got = causes_found(failure_causes(spark.createDataFrame(jobs, "id long, config_id string"), spark.createDataFrame(
        attempts + attempts[-1:], "id long, job_id long, created_at timestamp, failure_summary string")))
    assert got == expected_causes([dict(zip(("id", "config_id"), j)) for j in jobs], [
        dict(zip(("id", "job_id", "created_at", "failure_summary"), (i, j, us("2024-01-01 00:00:00"), s))) for i, j, _, s in attempts])


def test_freshness_matches_a_plain_walk_through_the_jobs(spark, odd_dir):
    as_of, runs = us("2024-02-29 18:00:00"), defaultdict(list)
    for j in rows_of(spark, odd_dir, "jobs"):
        at = j["created_at"] if j["updated_at"] is None else j["updated_at"]
        if (j["scope"] or "").lower() == (j["config_type"] or "").lower() == "sync" and at <= as_of:
            runs[j["config_id"]].append((at, (j["status"] or "").lower()))
    expected = []
    for c in rows_of(spark, odd_dir, "connections"):
        if not c["tombstone"]:
            good = sorted(at for at, status in runs[c["id"]] if status == "succeeded")
            last = good[-1] if good else None
            expected.append((c["id"], c["name"] or c["id"], last, last and (as_of - last) / 1e6,
                             (good[-1] - good[0]) / 1e6 / (len(good) - 1) if len(good) > 1 else None,
                             sum(status == "failed" and (last is None or at > last) for at, status in runs[c["id"]])))
    got = sorted(tuple(r) for r in micros(data_freshness_job(spark, odd_dir)))
    assert [tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in got] \
        == [tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in sorted(expected)]
