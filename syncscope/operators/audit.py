"""Pre-flight audit of the metadata tables before they feed the reports.

Turns the manual checklist into one job: required columns, unrecognised statuses,
dangling links and unreadable attempt outputs. Each table is scanned once with all
of its checks as conditional counts in a single aggregate; the two link checks are
anti-joins whose matches are only counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncscope.functions.columns import CONNECTION_STATUSES, JOB_STATUSES
from syncscope.functions.stats import parse_output, with_stats
from syncscope.sources.tables import METADATA_CONTRACT, MissingColumnError, conform, table_path


def require_columns(df: DataFrame, table: str, required: tuple[str, ...]) -> None:
    """Fail, naming the columns, when a table lacks any required column."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnError(f"{table}: missing required column(s) {', '.join(missing)}")


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def source_audit(actors: DataFrame, connections: DataFrame, jobs: DataFrame, attempts: DataFrame) -> DataFrame:
    """One row per check: the table it reads, that table's row count and the violations.

    Every input is reduced to one-row aggregates first; only those rows are combined.
    """
    actor_ids = actors.select(F.col("id").alias("__aid"))
    conn_ids = connections.select(F.col("id").alias("__cid"))
    job_ids = jobs.select(F.col("id").alias("__jid"))

    def counted(df: DataFrame, check: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("v")).select(F.lit(check).alias("check_name"), "v")

    def stacked(agg_row: DataFrame, checks: dict[str, str]) -> DataFrame:
        return agg_row.select(F.explode(F.array(*[
            F.struct(F.lit(check).alias("check_name"), F.col(column).cast("bigint").alias("v"))
            for check, column in checks.items()])).alias("__c")).select("__c.*")

    c = connections.select("id", "status", "source_id", "destination_id")
    conn_agg = c.agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(~F.coalesce(F.lower("status").isin(*CONNECTION_STATUSES), F.lit(False))).alias("status_bad"),
    )
    j = jobs.select("id", "status", "config_id")
    job_agg = j.agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(~F.coalesce(F.lower("status").isin(*JOB_STATUSES), F.lit(False))).alias("status_bad"),
    )
    totals = parse_output("output").getField("d").getField("sync").getField("standardSyncOutput").getField("totalStats")
    a = with_stats(attempts.select("job_id", "output").withColumn("__totals", totals))
    att_agg = a.agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(F.col("json_ok").eqNullSafe(False)).alias("invalid"),
        _count_if(F.col("json_ok").eqNullSafe(True) & ~F.col("numeric_ok")).alias("non_numeric"),
        _count_if(F.col("output").isNull() | F.col("__totals").isNull()).alias("missing"),
    )
    violations = [
        stacked(conn_agg, {"connections_status_unrecognised": "status_bad"}),
        stacked(job_agg, {"jobs_status_unrecognised": "status_bad"}),
        stacked(att_agg, {"attempts_output_invalid": "invalid", "attempts_stat_non_numeric": "non_numeric",
                          "attempts_stats_missing": "missing"}),
        counted(j.where(F.col("config_id").isNotNull())
                 .join(conn_ids, F.col("config_id") == F.col("__cid"), "left_anti"), "jobs_config_dangling"),
        counted(c.where(F.col("source_id").isNotNull())
                 .join(actor_ids, F.col("source_id") == F.col("__aid"), "left_anti"), "connections_source_dangling"),
        counted(c.where(F.col("destination_id").isNotNull())
                 .join(actor_ids, F.col("destination_id") == F.col("__aid"), "left_anti"),
                "connections_destination_dangling"),
        counted(attempts.select("job_id").join(job_ids, F.col("job_id") == F.col("__jid"), "left_anti"),
                "attempts_job_dangling"),
    ]
    found = violations[0]
    for part in violations[1:]:
        found = found.unionByName(part)
    row_counts = (conn_agg.select(F.lit("connections").alias("table_name"), "rows")
                  .unionByName(job_agg.select(F.lit("jobs").alias("table_name"), "rows"))
                  .unionByName(att_agg.select(F.lit("attempts").alias("table_name"), "rows")))
    table_of = F.when(F.col("check_name").startswith("connections_"), F.lit("connections")) \
                .when(F.col("check_name").startswith("jobs_"), F.lit("jobs")).otherwise(F.lit("attempts"))
    return (found.withColumn("table_name", table_of).join(row_counts, "table_name")
                 .select("check_name", "table_name", F.col("rows").cast("bigint").alias("row_count"),
                         F.col("v").cast("bigint").alias("violations")))


def source_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = {name: spark.read.parquet(table_path(source_dir, name)) for name in METADATA_CONTRACT}
    for name, df in raw.items():
        require_columns(df, name, METADATA_CONTRACT[name])
    actors = conform(raw["actors"], "actors", ("id",))
    connections = conform(raw["connections"], "connections", ("id", "status", "source_id", "destination_id"))
    jobs = conform(raw["jobs"], "jobs", ("id", "status", "config_id"))
    attempts = conform(raw["attempts"], "attempts", ("job_id", "output"))
    return source_audit(actors, connections, jobs, attempts)
