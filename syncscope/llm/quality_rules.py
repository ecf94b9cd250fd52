"""Quality rules whose thresholds follow the data: one set per language and source.

Every document gets a few counts (words, symbols, repeated lines and phrases). Their shares
go into quantile sketches per language and source, which Spark merges across tasks. What a
group allows starts at its own median, so a source of code may hold many symbols. On top
comes the largest of

* a small tolerance,
* the median itself, as shares vary in proportion to their size,
* a multiple of the group's spread, the distance from its median to its 90th percentile. More
  than three quarters of all groups need isn't granted: a source in which every third document
  is junk has a wide spread, but can't raise its limit by it.

Groups of fewer than ``min_rows`` documents go by their language, and small languages by all
documents. Two fixed rules come first: at least 50 words, and at most half of the words in
repeated phrases.

Only DataFrame functions are used. Odd input: null, empty and blank texts have zero counts
and are dropped; null languages and sources are groups like others; repeated rows count as
often as they occur; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncscope.llm.shared import read_table, stored

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
SPREAD = 6.0
SKETCH_K = 400
# Share of a document: counts to divide, and what is allowed above any group's median.
SHARES = {
    "symbol_share": ("n_symbols", "word_chars", 0.03),
    "repeat_share": ("n_repeat_words", "n_words", 0.03),
    "line_share": ("n_dup_lines", "n_lines", 0.10),
}


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a run of three which the array holds more than once."""
    def covered(runs: Column) -> Column:
        ordered = F.array_sort(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("i"))))
        places = _let(ordered, lambda s: F.sort_array(F.array_compact(F.transform(s, lambda e, i: F.when(
            F.coalesce(e.run == F.get(s, i - 1).run, F.lit(False)) | F.coalesce(e.run == F.get(s, i + 1).run, F.lit(False)), e.i)))))
        return _let(places, lambda p: F.aggregate(
            F.transform(p, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - at, F.lit(3)))), F.lit(0), lambda a, b: a + b))

    runs = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                       lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 4, 0).otherwise(_let(runs, lambda r: F.when(
        F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(covered(r))))


def text_counts(documents: DataFrame) -> DataFrame:
    """doc_id, lang, source and the counts that the rules use."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, BLANKS, "")) > 0)
    words = F.array_remove(F.split(text, r"[ \t-\r]+"), "")
    counted = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").alias("lang"), F.col("source").alias("source"),
        F.length(F.translate(text, BLANKS, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct"))).alias("lines"),
        _let(words, lambda x: F.struct(F.size(x).alias("n"), _repeated_words(x).alias("repeated"))).alias("words"))
    return counted.select("doc_id", "lang", "source", F.col("words.n").cast("long").alias("n_words"), "word_chars", "n_symbols",
                          (F.col("lines.n") - F.col("lines.distinct")).cast("long").alias("n_dup_lines"),
                          F.col("words.repeated").cast("long").alias("n_repeat_words"), F.col("lines.n").alias("n_lines"))


def _levels(sketches: DataFrame, prefix: str, keys: list[str]) -> DataFrame:
    """Median and spread of every share, per group of sketches."""
    def level(name: str) -> Column:
        middle, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.5, 0.9))
        return F.struct(middle.alias("middle"), (high - middle).alias("spread"))

    return sketches.select(*[F.col(k).alias(f"{prefix}_{k}") for k in keys],
                           F.struct(*[level(name).alias(name) for name in SHARES]).alias(prefix), F.col("n").alias(f"{prefix}_n"))


def group_limits(groups: DataFrame, min_rows: int) -> DataFrame:
    """The largest shares (``limit``) that each language and source (``own_lang``, ``own_source``) allows.

    groups: lang, source, n and one quantile sketch per share.
    """
    merged = [F.kll_merge_agg_double(name).alias(name) for name in SHARES]
    by_source = _levels(groups, "own", ["lang", "source"])
    by_lang = _levels(groups.groupBy("lang").agg(*merged, F.sum("n").alias("n")), "wide", ["lang"])
    overall = _levels(groups.groupBy(F.lit(1).alias("one")).agg(*merged, F.sum("n").alias("n")), "all", ["one"])
    usual = by_source.where(F.col("own_n") >= min_rows).groupBy(F.lit(1).alias("usual_one")).agg(F.struct(*[
        F.percentile_approx(f"own.{name}.spread", 0.75).alias(name) for name in SHARES]).alias("usual"))

    def limit(name: str, tolerance: float) -> Column:
        def value(part: str) -> Column:
            return F.when(F.col("own_n") >= min_rows, F.col(f"own.{name}.{part}")) \
                    .when(F.col("wide_n") >= min_rows, F.col(f"wide.{name}.{part}")).otherwise(F.col(f"all.{name}.{part}"))

        spread = F.least(value("spread"), F.col(f"usual.{name}"))  # a null doesn't count
        return value("middle") + F.greatest(F.lit(tolerance), value("middle"), (1 + SPREAD) * spread)

    return (by_source.join(by_lang, F.col("own_lang").eqNullSafe(F.col("wide_lang")))
                     .join(overall.join(usual, F.col("all_one") == F.col("usual_one"), "left"), F.lit(1) == F.col("all_one"))
                     .select("own_lang", "own_source", F.struct(*[
                         limit(name, tolerance).alias(name) for name, (_, _, tolerance) in SHARES.items()]).alias("limit")))


def apply_quality_rules(spark: SparkSession, documents: DataFrame, min_rows: int = 200) -> DataFrame:
    """Counts of every row of ``documents`` (doc_id, text, lang, source), base_failed and kept."""
    counts = stored(spark, text_counts(documents), "quality-counts")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rated = counts.select("*", failed.alias("base_failed"),
                          *[F.when(F.col("n_words") > 0, F.col(part) / F.col(whole)).otherwise(0.0).alias(name)
                            for name, (part, whole, _) in SHARES.items()])
    usable = rated.where(~F.col("base_failed"))
    groups = usable.groupBy("lang", "source").agg(
        *[F.kll_sketch_agg_double(name, SKETCH_K).alias(name) for name in SHARES], F.count(F.lit(1)).alias("n"))
    limits = group_limits(stored(spark, groups, "quality-sketches"), min_rows)
    within = F.lit(True)
    for name in SHARES:
        within = within & (F.col(name) <= F.col(f"limit.{name}"))
    return (rated.join(limits, F.col("lang").eqNullSafe(F.col("own_lang")) & F.col("source").eqNullSafe(F.col("own_source")), "left")
                 .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & F.coalesce(within, F.lit(True))).alias("kept")))


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts of every document and whether the rules keep it."""
    return apply_quality_rules(spark, read_table(spark, tables_dir, "documents"))
