"""What makes syncs fail, day by day: failures grouped by origin, type and message pattern.

An attempt's failure summary is a JSON document with an array of failures. It is parsed where it is read, and
only the distinct causes of an attempt are shuffled. Attempts and connections are both counted from one row
per cause and connection, so neither count multiplies rows for the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncscope.functions.columns import UNKNOWN, utc_date
from syncscope.sources.tables import read_table

FIELDS = {"origin": "failureOrigin", "type": "failureType", "pattern": "externalMessage"}


def _text(entry: Column, key: str) -> Column:
    """The field if it is a JSON string, else 'unknown'."""
    value = F.try_variant_get(entry, f"$.{key}", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(entry, f"$.{key}", "string")).otherwise(F.lit(UNKNOWN))


def causes(summary: str | Column) -> Column:
    """Distinct (origin, type, pattern) of a failure summary; numbers in a message become ``#``.

    A document that isn't JSON, or without failures, has one cause with all three unknown.
    """
    entries = F.try_variant_get(F.try_parse_json(summary), "$.failures", "array<variant>")
    entries = F.when(F.size(entries) > 0, entries).otherwise(F.array(F.parse_json(F.lit("{}"))))

    def cause(entry: Column) -> Column:
        texts = {name: _text(entry, key) for name, key in FIELDS.items()}
        texts["pattern"] = F.regexp_replace(texts["pattern"], "[0-9]+", "#")
        return F.struct(*[text.alias(name) for name, text in texts.items()])

    return F.array_distinct(F.transform(entries, cause))


def failure_causes(jobs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per UTC day of an attempt's start and per cause, the distinct attempts and connections it hit."""
    failed = attempts.where(F.col("failure_summary").isNotNull()).select(
        "id", "job_id", utc_date("created_at").alias("day"), causes("failure_summary").alias("causes")).dropDuplicates(["id"])
    owned = failed.join(jobs.select(F.col("id").alias("job_id"), "config_id"), "job_id", "left")
    by_connection = owned.select("day", "config_id", F.explode("causes").alias("c")) \
                         .groupBy("day", "c.origin", "c.type", "c.pattern", "config_id").agg(F.count(F.lit(1)).alias("n"))
    return by_connection.groupBy("day", "origin", "type", "pattern").agg(F.sum("n").alias("attempts"),
                                                                         F.count("config_id").alias("connections"))


def failure_causes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return failure_causes(read_table(spark, source_dir, "jobs", ("id", "config_id")),
                          read_table(spark, source_dir, "attempts", ("id", "job_id", "created_at", "failure_summary")))
