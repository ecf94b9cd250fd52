"""Find credentials in texts with rules whose candidates come from a trigram index.

1. Each rule's regular expression is turned into a Boolean trigram query: one set of
   trigrams per alternative of its fixed parts, of which one set must occur as a whole.
2. The index lists, for each trigram that some rule needs, the texts that hold it.
   Intersecting these postings gives every rule its candidates.
3. The rule's expression runs over the candidates only. Rules without fixed parts, such as
   long hexadecimal strings, run over all texts.

The index ignores case, so it may offer too many texts, never too few.

Only DataFrame functions are used. Odd input: null and empty texts have no spans; equal
texts share their postings; repeated rows are returned as often as they occur. Other
columns are ignored by the scan and kept by the redaction.
"""

from __future__ import annotations

from itertools import product
from re import _constants as ops
from re import _parser as regex_parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncscope.llm.shared import read_table


class Rule(NamedTuple):
    kind: str
    pattern: str
    group: int = 0  # the part whose length counts
    least: int = 1  # its least number of characters


ASSIGNED = """((?i:password|passwd|secret|token|api_?key))["']?\\x20*[:=]\\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# A private key from its BEGIN line to its END line. If another marker or nothing follows instead, the lines
# of base64 that come next belong to it. Line ends may be written as \\n. No loop backtracks, so long texts are safe.
KEY_LABEL = "[A-Z ]{0,20}PRIVATE KEY-----"
TO_END_LINE = f"[^-]*+(?:-{{1,4}}+[^-]++)*+-----END {KEY_LABEL}"
KEY_LINES = (r"(?:(?:[\s>]|\\[nr])++(?:Proc-Type|DEK-Info): [^\r\n\\]++)*+"
             r"(?:(?:(?:[\s>]|\\[nr])*+[A-Za-z0-9+/=]{16,}+)++"
             r"(?:(?:[\r\n>]|\\[nr])++[A-Za-z0-9+/=]{1,15}+(?![^\r\n\"'\\]))?+)?+")
BASE_RULES = (
    Rule("assign", ASSIGNED, group=2, least=6),
    Rule("access", "AKIA[A-Z0-9]+", least=20),
    Rule("hex", "[0-9a-f]{24,}", least=24),  # the same spans as [0-9a-f]+ of 24 characters or more
)
RULES = (
    *BASE_RULES,
    Rule("private_key", f"-----BEGIN {KEY_LABEL}(?:{TO_END_LINE}|{KEY_LINES})"),
    Rule("forge_token", "gh[opsur]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{36,}"),
    Rule("chat_token", "xox[abprs]-[A-Za-z0-9-]{10,}"),
)


def _fixed_parts(parsed) -> list[str]:
    """The texts an expression can consist of; a zero character stands for anything that varies."""
    out = [""]
    for op, value in parsed:
        if op is ops.LITERAL:
            parts = [chr(value)]
        elif op is ops.SUBPATTERN:
            parts = _fixed_parts(value[-1])
        elif op is ops.BRANCH:
            parts = [part for branch in value[1] for part in _fixed_parts(branch)]
        elif op is ops.MAX_REPEAT and value[:2] == (0, 1) and value[2][0][0] is ops.LITERAL:
            parts = ["", *_fixed_parts(value[2])]
        else:
            parts = ["\0"]
        out = [a + b for a, b in product(out, parts)]
    return out


def trigram_query(pattern: str) -> list[set[str]] | None:
    """Sets of lower-case trigrams, one of which a matching text holds as a whole; None: any text may match."""
    sets = []
    for text in _fixed_parts(regex_parser.parse(pattern)):
        runs = text.lower().split("\0")
        sets.append({run[i:i + 3] for run in runs for i in range(len(run) - 2)})
    return [s for s in sets if not any(other < s for other in sets)] if all(sets) else None


def _candidates(spark: SparkSession, keyed: DataFrame, queries: dict[str, list[set[str]]]) -> DataFrame:
    """(key, kinds): the rules whose trigram query a text satisfies."""
    clauses = [(kind, i, gram, len(grams)) for kind, sets in queries.items() for i, grams in enumerate(sets) for gram in grams]
    wanted = sorted({gram for _, _, gram, _ in clauses})
    low = keyed.select("key", F.lower("text").alias("low"))
    held = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(gram)), F.lit(gram)) for gram in wanted]))
    postings = low.select("key", F.explode(held).alias("gram")).distinct()
    clauses = spark.createDataFrame(clauses, "kind string, clause int, gram string, need int")  # a few rows for each rule
    return (postings.join(F.broadcast(clauses), "gram").groupBy("key", "kind", "clause", "need").agg(F.count(F.lit(1)).alias("n"))
                    .where("n = need").groupBy("key").agg(F.collect_set("kind").alias("kinds")))


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Spans (start, order, kind, end) of a rule's matches; code points from 0, end exclusive."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("all"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("part"))
    kind = "array<struct<start:int,order:int,kind:string,end:int>>"

    def step(state: Column, match: Column) -> Column:
        start = state.at + F.length(match["0"])
        end = start + F.coalesce(F.length(match["1"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(F.length(match["2"]) >= rule.least, F.concat(state.spans, F.array(span)))
                        .otherwise(state.spans).cast(kind).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("spans"))
    renamed = F.transform(found, lambda m: F.struct(m["gap"].alias("0"), m["all"].alias("1"), m["part"].alias("2")))
    return F.aggregate(renamed, start, step, lambda state: state.spans)


def find_secrets(spark: SparkSession, documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``documents`` with a column ``secrets``: spans (start, order, kind, end) sorted by start, then rule."""
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    columns = [c for c in documents.columns if c != "secrets"]
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.coalesce("text", F.lit("")).alias("text")) \
                    .withColumn("key", F.xxhash64("text"))
    candidates = _candidates(spark, rows, queries)
    found = [F.when(F.array_contains("kinds", rule.kind) if rule.kind in queries else F.lit(True), _spans(F.col("text"), rule, i))
             for i, rule in enumerate(rules)]
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")
    spans = F.array_sort(F.concat(*[F.coalesce(spans, none) for spans in found]))
    return rows.join(candidates, "key", "left").select("row", spans.alias("secrets")).select("row.*", "secrets")


def redact_secrets(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``[kind]``; overlapping spans become one."""
    columns = documents.columns

    def step(state: Column, span: Column) -> Column:
        shown = F.concat(F.substring("text", state.at + 1, span.start - state.at), F.lit("["), span.kind, F.lit("]"))
        return F.struct(F.greatest(state.at, span.end).alias("at"),
                        F.when(span.start >= state.at, F.concat(state.out, shown)).otherwise(state.out).alias("out"))

    clean = F.aggregate("secrets", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                        lambda state: F.concat(state.out, F.substring("text", state.at + 1, F.lit(2147483647))))
    found = find_secrets(spark, documents)
    text = F.when(F.size("secrets") > 0, clean).otherwise(F.col("text"))
    return found.select(*[text.alias("text") if c == "text" else F.col(f"`{c}`") for c in columns])


def _shown(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def secret_spans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many secrets of each basic kind it holds, a digest of these, and all spans."""
    found = find_secrets(spark, read_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s.order < len(BASE_RULES))
    return found.select(F.col("doc_id").cast("long").alias("doc_id"), *[count(rule.kind) for rule in BASE_RULES],
                        F.sha2(_shown(base), 256).alias("base_sha256"), _shown(F.col("secrets")).alias("spans"))
