"""Metric names and the gauge catalog."""

from __future__ import annotations

import re

DEFAULT_PREFIX = "elt"
_VALID_NAME = re.compile(r"^[a-zA-Z_][a-zA-Z0-9_]*$")


def normalize_prefix(prefix: str | None) -> str:
    """Trim, lower-case, turn '-' into '_', strip outer '_', default when empty.

    Raises ValueError when the result is not a valid metric name.
    """
    text = (prefix or "").strip().lower().replace("-", "_").strip("_")
    if not text:
        return DEFAULT_PREFIX
    if not _VALID_NAME.match(text):
        raise ValueError(f"invalid metric prefix {prefix!r}: must match [a-zA-Z_][a-zA-Z0-9_]*")
    return text


def metric_name(prefix: str | None, suffix: str) -> str:
    return f"{normalize_prefix(prefix)}_{suffix}"


# The fifteen gauges as (suffix, label names, one-line help text), in publication order.
GAUGES = (
    ("exporter_up", (), "1 when the last collection cycle succeeded, 0 when it failed."),
    ("exporter_last_success_timestamp_seconds", (), "Unix time at the end of the last successful collection cycle."),
    ("exporter_last_collection_duration_seconds", (), "Wall time of the last collection cycle in seconds."),
    ("running_jobs", (), "Jobs currently running, pending or incomplete."),
    ("sync_failed_last_1h", (), "Jobs that failed in the last hour."),
    ("sync_failed_last_24h", (), "Jobs that failed in the last 24 hours."),
    ("sync_succeeded_last_24h", (), "Jobs that succeeded in the last 24 hours."),
    ("sync_cancelled_last_24h", (), "Jobs that were cancelled in the last 24 hours."),
    ("connection_info", ("connection_id", "connection_name", "source_name", "destination_name"),
     "Connection metadata; the value is always 1."),
    ("connection_status", ("connection_id", "status"), "Current connection status; 1 for the current status only."),
    ("sync_last_duration_seconds", ("connection_id",), "Duration in seconds of the latest sync per connection."),
    ("sync_records_committed", ("connection_id",), "Records committed by the latest sync per connection."),
    ("sync_records_emitted", ("connection_id",), "Records emitted by the latest sync per connection."),
    ("sync_bytes_committed", ("connection_id",), "Bytes committed by the latest sync per connection."),
    ("sync_bytes_emitted", ("connection_id",), "Bytes emitted by the latest sync per connection."),
)
HEALTH_SUFFIXES = ("exporter_up", "exporter_last_success_timestamp_seconds", "exporter_last_collection_duration_seconds")
GLOBAL_SUFFIXES = ("running_jobs", "sync_failed_last_1h", "sync_failed_last_24h", "sync_succeeded_last_24h",
                   "sync_cancelled_last_24h")
SYNC_SUFFIXES = ("sync_last_duration_seconds", "sync_records_committed", "sync_records_emitted",
                 "sync_bytes_committed", "sync_bytes_emitted")


def help_texts(prefix: str | None = None) -> list[tuple[str, str]]:
    """(metric name, help text) for every gauge under a prefix."""
    return [(metric_name(prefix, suffix), text) for suffix, _, text in GAUGES]
