"""Reports on sync runs against plain Python versions, on the small table copy with odd rows, and on rows made up here."""

import datetime as dt
import json
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from syncscope.operators.outages import endpoint_outages, endpoint_outages_job
from syncscope.plans.run_facts import connection_timeline, sync_run_facts_job
from syncscope.sources.tables import read_table
from tests.test_past import micros, rows_of

UTC = dt.timezone.utc


def is_sync(job):
    return (job["scope"] or "").lower() == "sync" and (job["config_type"] or "").lower() == "sync"


def outcome(job):
    return (job["status"] or "").lower() if is_sync(job) and (job["status"] or "").lower() in ("failed", "succeeded") else None


def expected_outages(jobs, connections, actors, least):
    ends = {c["id"]: {c["source_id"], c["destination_id"]} - {None} for c in connections}
    names, runs, out = {a["id"]: a["name"] or "unknown" for a in actors}, defaultdict(list), set()
    for job in jobs:
        for actor in ends.get(job["config_id"], ()) if outcome(job) else ():
            if actor in names:
                at = job["created_at"] if job["updated_at"] is None else job["updated_at"]
                runs[actor].append((at, job["id"], outcome(job) == "failed", job["config_id"]))
    for actor, own in runs.items():
        stretch = []
        for run in sorted(own) + [(None, None, False, None)]:
            if run[2]:
                stretch.append(run)
                continue
            hit = len({r[3] for r in stretch})
            if hit >= least:
                out.add((actor, stretch[0][1], names[actor], stretch[0][0], stretch[-1][0], run[0], len(stretch), hit))
            stretch = []
    return out


@pytest.mark.parametrize("least", [1, 2])
def test_outages_match_a_walk_through_each_endpoints_runs(spark, odd_dir, least):
    expected = expected_outages(*[rows_of(spark, odd_dir, t) for t in ("jobs", "connections", "actors")], least)
    assert expected
    got = micros(endpoint_outages_job(spark, odd_dir, least))
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_outages_across_hours_with_ties_and_without_recovery(spark):
    at = lambda minute: dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(minutes=minute)
    runs = [(1, "a", 0, "succeeded"), (2, "a", 50, "FAILED"), (3, "b", 200, "failed"), (4, "b", 500, "succeeded"), (5, "b", 500, "failed"),
            (6, "a", 500, "failed"), (7, "a", 900, "failed"), (8, "a", 901, "cancelled"), (9, None, 70, "succeeded"), (10, "gone", 70, "succeeded")]
    jobs = spark.createDataFrame([(i, c, "sync", "Sync", s, at(m), None) for i, c, m, s in runs],
                                 "id long, config_id string, scope string, config_type string, status string, created_at timestamp, updated_at timestamp")
    connections = spark.createDataFrame([("a", "x", "x"), ("b", "x", None)], "id string, source_id string, destination_id string")
    actors = spark.createDataFrame([("x", "")], "id string, name string")
    got = sorted((r.first_job_id, r.actor_name, r.failures, r.connections, r.recovered_at is None)
                 for r in endpoint_outages(spark, jobs, connections, actors).collect())
    assert got == [(2, "unknown", 2, 2, False), (5, "unknown", 3, 2, True)]
    assert endpoint_outages(spark, jobs.limit(0), connections, actors).count() == 0


def expected_releases(jobs):
    counts = defaultdict(lambda: [0, 0])
    for job in jobs:
        if outcome(job) is None or job["config"] is None:
            continue
        try:
            config = json.loads(job["config"])
        except ValueError:
            continue
        sync = config.get("sync") if isinstance(config, dict) else None
        images = {sync.get(k) for k in ("sourceImage", "destinationImage") if isinstance(sync.get(k), str)} if isinstance(sync, dict) else set()
        for image in images:
            if ":" in image:
                counts[tuple(image.rsplit(":", 1))][0] += 1
                counts[tuple(image.rsplit(":", 1))][1] += outcome(job) == "failed"
    number = r"(0|[1-9][0-9]{0,8})"
    order = defaultdict(list)
    for connector, release in counts:
        if re.fullmatch(rf"{number}\.{number}\.{number}", release):
            order[connector].append((tuple(map(int, release.split("."))), release))
    out = {}
    for (connector, release), (n, failed) in counts.items():
        lower = [r for r in sorted(order[connector]) if (release in [x[1] for x in order[connector]]) and r[0] < tuple(map(int, release.split(".")))]
        before = lower[-1][1] if lower else None
        share = failed / n
        change = share - counts[connector, before][1] / counts[connector, before][0] if before else None
        out[connector, release] = (n, failed, share, before, change)
    return out


def test_run_facts_match_a_plain_version(spark, odd_dir, tmp_path):
    from syncscope.operators.attempts import conform_attempts

    jobs, changes, connections = (rows_of(spark, odd_dir, t) for t in ("jobs", "metadata_changes", "connections"))
    volumes = {r.id: (r.records_committed or 0, r.bytes_committed or 0) for r in conform_attempts(read_table(spark, odd_dir, "attempts")).collect()}
    tries, history = defaultdict(dict), defaultdict(list)
    for a in rows_of(spark, odd_dir, "attempts"):
        tries[a["job_id"]][a["id"]] = a
    for c in sorted(changes, key=lambda c: (c["changed_at"], c["change_id"])):
        history[c["entity"], c["entity_id"]].append(c)
    ends = {c["id"]: (c["source_id"], c["destination_id"]) for c in connections}

    def state(entity, item, moment):
        return ([c for c in history.get((entity, item), []) if c["changed_at"] <= moment] or [{"name": None, "status": None}])[-1]

    expected = {}
    for job in filter(is_sync, jobs):
        own, made, item = list(tries[job["id"]].values()), job["created_at"], job["config_id"]
        took = lambda a: max((a["updated_at"] or a["created_at"]) - a["created_at"], 0) / 1e6
        now, status = state("connection", item, made), state("connection", item, made)["status"]
        expected[job["id"]] = (
            item, made, len(own), pytest.approx(max(min(a["created_at"] for a in own) - made, 0) / 1e6) if own else None,
            pytest.approx(sum(map(took, own))), pytest.approx(sum(took(a) for a in own if a["status"].lower() == "failed")),
            *[pytest.approx(sum(volumes[a["id"]][i] for a in own)) for i in (0, 1)],
            now["name"] or item, "unknown" if status is None else status.lower(),
            *[state("actor", end, made)["name"] or "unknown" for end in ends.get(item, (None, None))])
    for _ in range(2):  # the second run replaces the table
        got = {r.job_id: tuple(r)[1:] for r in micros(sync_run_facts_job(spark, odd_dir, str(tmp_path)))}
        assert got == expected
    assert len(list(tmp_path.glob("data/part=*/day=2024-02-*"))) == 2 * 29


def test_timeline_has_one_period_per_moment(spark, odd_dir):
    timeline = connection_timeline(read_table(spark, odd_dir, "metadata_changes"), read_table(spark, odd_dir, "connections"))
    assert timeline.groupBy("id", "valid_from").count().where("count > 1").count() == 0
    assert timeline.where(F.col("valid_to") <= F.col("valid_from")).count() == 0
