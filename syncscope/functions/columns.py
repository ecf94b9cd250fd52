"""Scalar Column helpers shared by the reports.

Every helper returns a built-in Spark expression, so it stays inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Job statuses that count as "running" in the running-jobs gauge.
RUNNING_STATUSES = ("running", "pending", "incomplete")
# Job statuses a report recognises after lower-casing.
JOB_STATUSES = ("pending", "running", "incomplete", "failed", "succeeded", "cancelled")
# Connection statuses a report recognises after lower-casing.
CONNECTION_STATUSES = ("active", "inactive", "deprecated")

LABEL_MAX_CHARS = 200
UNKNOWN = "unknown"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_instant(value: str | datetime) -> datetime:
    """Parse a job argument such as '2024-02-29 18:00:00' as a UTC instant."""
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    text = value.strip().replace("T", " ")
    if text.endswith(" UTC"):
        text = text[: -len(" UTC")]
    if text.endswith("Z"):
        text = text[:-1]
    parsed = datetime.fromisoformat(text)
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=timezone.utc)
    return parsed.astimezone(timezone.utc)


def ts_lit(value: str | datetime) -> Column:
    """A timestamp literal for a UTC instant, independent of the session time zone."""
    return F.lit(utc_instant(value)).cast("timestamp")


def is_live(tombstone: str | Column = "tombstone") -> Column:
    """A row is live unless its soft-delete flag is true; NULL counts as live."""
    return ~F.coalesce(col_of(tombstone), F.lit(False))


def is_sync_job(scope: str | Column = "scope", config_type: str | Column = "config_type") -> Column:
    """Both scope and config type equal 'sync' after lower-casing, without trimming."""
    return (F.lower(col_of(scope)) == F.lit("sync")) & (F.lower(col_of(config_type)) == F.lit("sync"))


def event_time(updated: str | Column = "updated_at", created: str | Column = "created_at") -> Column:
    """A job's event time: its last update, or its creation when it was never updated."""
    return F.coalesce(col_of(updated), col_of(created))


def at_or_after(cutoff: Column, updated: str | Column = "updated_at",
                created: str | Column = "created_at") -> Column:
    """event_time >= cutoff, written as an OR so that both arms reach the Parquet scan."""
    u, c = col_of(updated), col_of(created)
    return (u >= cutoff) | (u.isNull() & (c >= cutoff))


def display_name(name: str | Column, fallback: str | Column) -> Column:
    """The name unless NULL or empty, else the fallback."""
    return F.coalesce(F.nullif(col_of(name), F.lit("")), col_of(fallback))


def actor_display_name(name: str | Column) -> Column:
    """An endpoint's name, or 'unknown' when it is NULL, empty or missing."""
    return F.coalesce(F.nullif(col_of(name), F.lit("")), F.lit(UNKNOWN))


def normalize_status(status: str | Column = "status") -> Column:
    """Lower-cased status, NULL becoming 'unknown'; blanks are kept."""
    return F.coalesce(F.lower(col_of(status)), F.lit(UNKNOWN))


def duration_seconds(start: str | Column, finish: str | Column) -> Column:
    """finish - start in fractional seconds (microsecond precision), at least 0, 0 when unknown."""
    micros = F.unix_micros(col_of(finish)) - F.unix_micros(col_of(start))
    return F.coalesce(F.greatest(micros.cast("double") / F.lit(1e6), F.lit(0.0)), F.lit(0.0))


def epoch_seconds(ts: str | Column) -> Column:
    """Epoch seconds of a timestamp with its microsecond fraction."""
    return F.unix_micros(col_of(ts)).cast("double") / F.lit(1e6)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(86_400_000_000)).cast("int"))


def label_value(c: str | Column) -> Column:
    """A label value: NULL becomes 'unknown'; anything else keeps its first 200 characters."""
    return F.coalesce(F.substring(col_of(c).cast("string"), 1, LABEL_MAX_CHARS), F.lit(UNKNOWN))


def sample_value(c: str | Column, default: float = 0.0) -> Column:
    """A sample value as a double; NULL or unparsable gives the default."""
    return F.coalesce(col_of(c).try_cast("double"), F.lit(float(default)))
