"""Series identity for metric samples.

A series is a metric name plus a set of label pairs. Spark cannot group, join or
deduplicate on a map column, so every sample also carries a canonical text key:
``metric{k1="v1",k2="v2"}`` with label names in ascending binary order and backslash,
double quote and newline in values written as ``\\\\``, ``\\"`` and ``\\n``. An empty label
set gives the bare metric name. This is also the sample line format of the
Prometheus text exposition.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from syncscope.functions.columns import col_of

LABELS_MAP = T.MapType(T.StringType(), T.StringType())
LABEL_PAIRS = T.ArrayType(T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("value", T.StringType()),
]))


def labels_map(labels_json: str | Column = "labels") -> Column:
    """Parse a JSON object of label name to string value into a map."""
    return F.from_json(col_of(labels_json), LABELS_MAP)


def escape_label_value(value: Column) -> Column:
    """Escape backslash, double quote and newline the way the text exposition does."""
    v = F.replace(value, F.lit("\\"), F.lit("\\\\"))
    v = F.replace(v, F.lit('"'), F.lit('\\"'))
    return F.replace(v, F.lit("\n"), F.lit("\\n"))


def sorted_pairs(labels: str | Column) -> Column:
    """Label pairs of a map as array<struct<name, value>>, sorted by name (binary order)."""
    entries = F.array_sort(F.map_entries(col_of(labels)))
    return F.transform(
        entries, lambda e: F.struct(e.getField("key").alias("name"), e.getField("value").alias("value"))
    ).cast(LABEL_PAIRS)


def series_key(metric: str | Column, labels: str | Column) -> Column:
    """The canonical series text of a metric and a label map."""
    entries = F.array_sort(F.map_entries(col_of(labels)))
    parts = F.transform(
        entries,
        lambda e: F.concat(e.getField("key"), F.lit('="'), escape_label_value(e.getField("value")), F.lit('"')),
    )
    m = col_of(metric)
    return F.when(F.size(entries) == 0, m).otherwise(F.concat(m, F.lit("{"), F.array_join(parts, ","), F.lit("}")))


def with_series(samples, labels_json: str = "labels", metric: str = "metric", keep_map: bool = False):
    """Add ``series`` (and ``label_map`` when asked) to raw samples whose labels are JSON text."""
    df = samples.withColumn("label_map", labels_map(labels_json))
    df = df.withColumn("series", series_key(metric, "label_map"))
    return df if keep_map else df.drop("label_map")
