"""Numbering, publication, refresh and strict JSON on hand-built inputs."""

import shutil
from datetime import datetime, timedelta, timezone

import pytest

from syncscope.functions.stats import with_stats
from syncscope.sources.tables import SCHEMAS
from syncscope.streaming.streams import read_stream

SAMPLES = "metric string, labels string, value double, ts timestamp, cycle_id long, instance string"
CYCLES = "cycle_id long, instance string, ts timestamp, ok boolean, duration_seconds double, error_class string"


def at(minute):
    return datetime(2024, 1, 1, 0, minute, tzinfo=timezone.utc)


@pytest.mark.parametrize("layout", ["cycles.parquet", "cycles"])
@pytest.mark.parametrize("scheme", ["", "file://"])
def test_streams_read_tables_stored_as_folders(spark, sf001, tmp_path, layout, scheme):
    (tmp_path / layout).mkdir()
    shutil.copy(f"{sf001}/cycles.parquet", tmp_path / layout / "part-0.parquet")
    stream = read_stream(spark, f"{scheme}{tmp_path}", "cycles")
    assert stream.isStreaming and stream.columns == SCHEMAS["cycles"].fieldNames()


def test_only_whole_standard_json_is_valid(spark):
    valid = ['{"sync":{}}', "null", "3", '["a"]', '{"sync":{"standardSyncOutput":{"totalStats":{"recordsCommitted":"7"}}}}']
    invalid = ['{"sync":{}} x', '{"sync":{}}{"sync":{}}', "{'sync':{}}", "", "{bad", '{"sync":NaN}']
    rows = spark.createDataFrame([(t, True) for t in valid] + [(t, False) for t in invalid], "output string, expected boolean")
    assert [r.output for r in with_stats(rows).where("json_ok != expected").collect()] == []
