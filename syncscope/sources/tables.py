"""Declared schemas and readers for the stored tables.

The metadata tables (actors, connections, jobs, attempts) are copies of a data-sync
platform's operational database. The exporter tables (cycles, metric_samples) are the
collection log and the published samples; alert_rules and watchlist are small
configuration tables.

Readers select only the columns a report needs, so Parquet reads only those columns,
and cast each column to its declared type (ids and statuses as text, times as UTC
timestamps), which also absorbs files written with ``timestamp_ntz`` or integer ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, B, L, I, D, TS = T.StringType(), T.BooleanType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "actors": _schema(("id", S), ("name", S), ("actor_type", S), ("connector", S), ("workspace_id", S),
                      ("tombstone", B), ("created_at", TS)),
    "connections": _schema(("id", S), ("name", S), ("source_id", S), ("destination_id", S), ("status", S),
                           ("tombstone", B), ("schedule_type", S), ("created_at", TS), ("updated_at", TS)),
    "jobs": _schema(("id", L), ("config_id", S), ("scope", S), ("config_type", S), ("status", S),
                    ("created_at", TS), ("updated_at", TS), ("config", S)),
    "attempts": _schema(("id", L), ("job_id", L), ("attempt_number", I), ("status", S), ("created_at", TS),
                        ("updated_at", TS), ("output", S), ("failure_summary", S)),
    "cycles": _schema(("cycle_id", L), ("instance", S), ("ts", TS), ("ok", B), ("duration_seconds", D),
                      ("error_class", S)),
    "metric_samples": _schema(("metric", S), ("labels", S), ("value", D), ("ts", TS), ("cycle_id", L),
                              ("instance", S)),
    "alert_rules": _schema(("rule_id", L), ("rule_name", S), ("metric", S), ("comparison", S),
                           ("threshold", D), ("severity", S)),
    "watchlist": _schema(("connection_id", S), ("team", S), ("added_at", TS)),
    "metadata_changes": _schema(("change_id", L), ("entity", S), ("entity_id", S), ("name", S), ("status", S),
                                ("tombstone", B), ("changed_at", TS)),
}

# The columns the four exporter queries rely on: the metadata contract.
METADATA_CONTRACT: dict[str, tuple[str, ...]] = {
    "actors": ("id", "name"),
    "connections": ("id", "name", "source_id", "destination_id", "status", "tombstone"),
    "jobs": ("id", "config_id", "scope", "config_type", "status", "created_at", "updated_at"),
    "attempts": ("job_id", "created_at", "updated_at", "output"),
}


class MissingColumnError(ValueError):
    """A source table lacks a column of the contract."""


def _status(path: str):
    """What Spark's file system knows of a path; None if there is nothing."""
    spark = SparkSession.active()
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return files.getFileStatus(location) if files.exists(location) else None


def table_path(source_dir: str, name: str) -> str:
    """Location of a stored table: ``<dir>/<name>.parquet`` when present, else ``<dir>/<name>``."""
    base = source_dir.rstrip("/")
    candidate = f"{base}/{name}.parquet"
    return candidate if _status(candidate) is not None else f"{base}/{name}"


def is_single_file(path: str) -> bool:
    """Whether a table is stored as one file instead of a folder."""
    status = _status(path)
    return status is not None and status.isFile()


def conform(df: DataFrame, table: str, columns: tuple[str, ...] | None = None,
            rename: dict[str, str] | None = None) -> DataFrame:
    """Select ``columns`` of ``table`` from a raw DataFrame and cast them to the declared types.

    ``rename`` maps a contract name to the source column that holds it, for sources whose
    column names drifted. A missing column raises MissingColumnError naming it.
    """
    schema = SCHEMAS[table]
    wanted = columns or tuple(schema.fieldNames())
    rename = rename or {}
    present = set(df.columns)
    out = []
    for name in wanted:
        source = rename.get(name, name)
        if source not in present:
            raise MissingColumnError(f"{table}: missing column {name!r} (looked for {source!r})")
        out.append(F.col(f"`{source}`").cast(schema[name].dataType).alias(name))
    return df.select(*out)


def read_table(spark: SparkSession, source_dir: str, name: str, columns: tuple[str, ...] | None = None,
               rename: dict[str, str] | None = None) -> DataFrame:
    """Read a stored table, keeping only ``columns`` and casting them to the declared types."""
    raw = spark.read.parquet(table_path(source_dir, name))
    return conform(raw, name, columns, rename)


def read_tables(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, source_dir, n) for n in names]
