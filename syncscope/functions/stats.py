"""Reading sync volumes from an attempt's JSON output.

The output document carries four totals under ``sync.standardSyncOutput.totalStats``.
The rules follow a database's ``#>>`` path read followed by a cast to double:

* a JSON number, or a string holding a decimal number, gives its value;
* NULL output, a missing path or JSON ``null`` gives 0;
* with duplicate keys the last occurrence counts;
* text that is not JSON, or a present value that is not numeric, is an error in strict
  mode and NULL in lenient mode.

The document is parsed once with ``from_json`` into string leaves, which keeps numbers as
written and quoted numbers as their text, then each leaf is checked and cast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from syncscope.functions.columns import col_of

# The four totals, as (output column, JSON key under totalStats).
STAT_FIELDS = (
    ("records_committed", "recordsCommitted"),
    ("records_emitted", "recordsEmitted"),
    ("bytes_committed", "bytesCommitted"),
    ("bytes_emitted", "bytesEmitted"),
)
STAT_COLUMNS = tuple(name for name, _ in STAT_FIELDS)

_CORRUPT = "_corrupt_output"
_TOTALS = T.StructType([T.StructField(key, T.StringType()) for _, key in STAT_FIELDS])
OUTPUT_SCHEMA = T.StructType([
    T.StructField("sync", T.StructType([
        T.StructField("standardSyncOutput", T.StructType([
            T.StructField("totalStats", _TOTALS),
        ])),
    ])),
])
_ANY_SCHEMA = T.StructType([T.StructField("d", T.StringType()), T.StructField(_CORRUPT, T.StringType())])
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false",
                  "allowNonNumericNumbers": "false"}

# A decimal number as text: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def parse_document(document: str | Column, schema: T.StructType) -> Column:
    """Parse a JSON document into ``schema``, found in the result's field ``d``."""
    wrapped = T.StructType([T.StructField("d", schema), T.StructField(_CORRUPT, T.StringType())])
    return F.from_json(_wrapped(document), wrapped, _PARSE_OPTIONS)


def parse_output(output: str | Column = "output") -> Column:
    """Parse the output document once; the result feeds ``with_stats``."""
    return parse_document(output, OUTPUT_SCHEMA)


def _wrapped(output: str | Column) -> Column:
    """The document as a member of another, so that text after its end makes it invalid."""
    return F.concat(F.lit('{"d":'), col_of(output), F.lit("}"))


def output_is_json(output: str | Column, parsed: Column) -> Column:
    """True when a non-NULL output is valid JSON, NULL when output is NULL.

    Documents of the expected shape parse cleanly; only the rest (truncated text, a
    scalar where an object was expected) is re-checked with a full JSON read.
    """
    out = col_of(output)
    full_read_ok = F.from_json(_wrapped(out), _ANY_SCHEMA, _PARSE_OPTIONS).getField(_CORRUPT).isNull()
    clean = parsed.isNotNull() & parsed.getField(_CORRUPT).isNull()
    return F.when(out.isNull(), F.lit(None).cast("boolean")).when(clean, F.lit(True)).otherwise(full_read_ok)


def _leaf(parsed: Column, key: str) -> Column:
    return parsed.getField("d").getField("sync").getField("standardSyncOutput").getField("totalStats").getField(key)


def _leaf_is_numeric(text: Column) -> Column:
    return text.isNull() | text.rlike(DECIMAL_TEXT)


def with_stats(df: DataFrame, output: str = "output", prefix: str = "") -> DataFrame:
    """Add the four lenient totals and the ``json_ok`` and ``numeric_ok`` flags as columns.

    Totals are 0 for absent or null values, NULL when not numeric, and all four NULL when
    the document is not JSON. ``json_ok`` is NULL for a NULL output. The document is
    parsed once per row.
    """
    parsed, ok = F.col("__parsed"), F.col("__json_ok")
    df = df.withColumn("__parsed", parse_output(output))
    df = df.withColumn("__json_ok", output_is_json(output, parsed))
    values, numeric = [], []
    for name, key in STAT_FIELDS:
        text = _leaf(parsed, key)
        is_num = _leaf_is_numeric(text)
        numeric.append(is_num)
        value = F.when(text.isNull(), F.lit(0.0)).when(is_num, text.try_cast("double"))
        values.append(F.when(ok.eqNullSafe(False), F.lit(None).cast("double")).otherwise(value).alias(prefix + name))
    numeric_ok = (numeric[0] & numeric[1] & numeric[2] & numeric[3]).alias(prefix + "numeric_ok")
    return df.select(*[c for c in df.columns if c not in ("__parsed", "__json_ok")], *values,
                     ok.alias(prefix + "json_ok"), numeric_ok)


def output_is_valid(json_ok: str | Column = "json_ok", numeric_ok: str | Column = "numeric_ok") -> Column:
    """An output passes a strict read when it is NULL, or JSON with only numeric totals."""
    j = col_of(json_ok)
    return j.isNull() | (j & col_of(numeric_ok))


def strict_stats(df: DataFrame, output: str = "output", context: str = "attempt output") -> DataFrame:
    """Add the four totals as strict doubles: 0 for absent values, and a job failure on
    output that is not JSON or holds a non-numeric total."""
    df = with_stats(df, output)
    bad = ~output_is_valid()
    message = F.concat(F.lit(f"invalid {context}: "), F.coalesce(F.substring(F.col(output), 1, 120), F.lit("")))
    # In a filter, so that the check also runs when nobody reads the totals.
    df = df.where(F.when(bad, F.raise_error(message).cast("boolean")).otherwise(F.lit(True)))
    checked = [F.coalesce(F.col(n), F.lit(0.0)).alias(n) for n in STAT_COLUMNS]
    keep = [c for c in df.columns if c not in STAT_COLUMNS and c not in ("json_ok", "numeric_ok")]
    return df.select(*keep, *checked)
