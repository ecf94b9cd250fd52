"""Mix the sources of a corpus to target weights, in an order that keeps the mix even throughout.

1. Every source gets a target number of words by its weight. No source is repeated more than
   ``max_repeats`` times; what it can't take goes to the others by their weights.
2. The documents of a source are shuffled and laid end to end, again and again up to the
   target. This stream is cut into blocks of equally many words.
3. Slots are points of the van der Corput sequence on a line on which every source owns a
   stretch as long as its number of blocks. A point belongs to the source whose stretch holds
   it. As the sequence fills the line evenly at every moment, each stretch of the schedule
   holds the sources nearly in proportion to their targets.
4. The slots of a source are ranked in the order of the sequence, and its block of the same rank
   goes there.

A slot's rank needs no sort: of the points of a stretch, those that come earlier are counted by
their lowest bits. The shuffle of a source is a sum over about sqrt(n) buckets of about sqrt(n)
documents each, so a source that holds most of the corpus never meets in one task.

Only DataFrame functions are used. Words are stretches without the blanks 0x20 and 0x09 to 0x0D.
Reruns give the same mix. Odd input: null, empty and blank texts have no words and are never
taken; null is a source like others; repeated rows are documents of their own; a source without
a positive weight has the target 0; other columns are ignored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncscope.llm.shared import read_table, stored

BLANKS = " \t\n\x0b\x0c\r"
CHUNK = 4096
ROW = ["source_no", "bucket", "number"]


def count_words(text: Column) -> Column:
    """Number of words of a text, 0 for null."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(F.coalesce(trimmed, F.lit("")) == "", 0).otherwise(F.size(F.split(trimmed, r"[ \t-\r]+"))).cast("long")


def source_targets(sizes: DataFrame, share: float, max_repeats: float) -> DataFrame:
    """``sizes`` (source, weight, source_size) with source_no and target, the words to take.

    Targets add up to ``share`` times all words and are in proportion to the weights, except where a
    source reaches ``max_repeats`` times its size. The table has one row per weighted source.
    """
    weight = F.when(F.col("weight") > 0, F.col("weight").cast("double")).otherwise(0.0)
    most = F.col("source_size") * float(max_repeats)
    rows = sizes.select("source", weight.alias("weight"), "source_size", most.alias("most"),
                        F.when(weight > 0, most / weight).alias("level"), F.lit(1).alias("one"))
    # A source is full once the words per weight reach its level. With sources in order of their levels,
    # try each as the first one that isn't full.
    everything = Window.partitionBy("one")
    by_level = everything.orderBy("level", "source")
    open_ones = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    weighted = F.when(F.col("level").isNotNull(), F.col("most"))
    rest = (F.sum("source_size").over(everything) * float(share)
            - F.sum(weighted).over(everything) + F.sum(weighted).over(open_ones))
    per_weight = F.when(F.col("level").isNotNull(), rest / F.sum("weight").over(open_ones))
    tried = rows.withColumn("per_weight", per_weight)
    reached = F.max(F.when(F.col("per_weight") <= F.col("level"), F.col("per_weight"))).over(everything)
    target = F.when(F.col("level").isNull(), 0.0).otherwise(F.least("most", F.col("weight") * reached))  # a null doesn't count
    return tried.select(F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())).alias("source_no"),
                        "source", "source_size", target.alias("target"))


def shuffled_documents(spark: SparkSession, documents: DataFrame, weights: DataFrame, share: float = 1.5,
                       max_repeats: float = 2.0, seed: int = 0) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text, source), with its place in its source's shuffled order.

    weights: (source, weight). Columns: the row's key (source_no, bucket, number), doc_id, source, size in
    words, source_size, target, and before: the words of the source that come before.
    """
    sized = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").alias("source"), count_words(F.col("text")).alias("size"))
    sized = stored(spark, sized.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "size")), "mix-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    given = weights.select(F.col("source").alias("weighted"), "weight")
    totals = totals.join(given, F.col("source").eqNullSafe(F.col("weighted")), "left")
    sources = stored(spark, source_targets(totals, share, max_repeats), "mix-sources")

    bits = max(1, math.ceil(math.log2(max(sized.count(), 1)) / 2))
    rows = (sized.join(sources.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named")))
                 .withColumn("bucket", F.shiftrightunsigned("draw", 64 - bits)))
    in_bucket = Window.partitionBy("source_no", "bucket").orderBy("draw", "doc_id", "size")
    rows = rows.withColumn("number", F.row_number().over(in_bucket)) \
               .withColumn("inside", F.sum("size").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    earlier = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = rows.groupBy("source_no", "bucket").agg(F.sum("size").alias("words")) \
                  .select("source_no", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("outside"))
    placed = rows.join(buckets, ["source_no", "bucket"])
    return stored(spark, placed.select(*ROW, "doc_id", "source", "size", "source_size", "target",
                                       (F.col("outside") + F.col("inside")).alias("before")), "mix-order")


def _earlier(point: Column, low: Column, high: Column, bits: int) -> Column:
    """How many whole numbers from ``low`` to below ``high`` the van der Corput sequence visits before ``point``.

    It visits numbers of ``bits`` bits in the order of their reversed bits. So an earlier number agrees with
    ``point`` in some lowest bits, and has a 0 where ``point`` has the next 1.
    """
    count = F.lit(0).cast("long")
    for i in range(bits):
        low_bits, step = point.bitwiseAND((1 << i) - 1), 1 << (i + 1)
        alike = F.shiftright(high - low_bits + (step - 1), i + 1) - F.shiftright(low - low_bits + (step - 1), i + 1)
        count = count + F.shiftright(point, i).bitwiseAND(1) * alike
    return count


def schedule(sources: DataFrame, block_words: int) -> DataFrame:
    """(source_no, block, slot): where in the mix every block of a source goes; slots count from 0.

    sources: (source_no, target).
    """
    blocks = F.ceil(F.floor("target") / F.lit(block_words)).cast("long")
    stretch = Window.partitionBy(F.lit(1)).orderBy("source_no")
    lines = sources.select("source_no", blocks.alias("blocks"), F.sum(blocks).over(stretch).alias("high")) \
                   .select("source_no", (F.col("high") - F.col("blocks")).alias("low"), "high").where("low < high")
    total = lines.agg(F.max("high")).first()[0] or 0
    chunks = lines.select("*", F.explode(F.sequence(F.floor(F.col("low") / CHUNK), F.floor((F.col("high") - 1) / CHUNK))).alias("chunk")) \
                  .repartition("source_no", "chunk")
    points = chunks.select("source_no", "low", "high", F.explode(F.sequence(
        F.greatest("low", F.col("chunk") * CHUNK), F.least("high", (F.col("chunk") + 1) * CHUNK) - 1)).alias("point"))
    bits = max(1, int(total - 1).bit_length())
    return points.select("source_no", _earlier(F.col("point"), F.col("low"), F.col("high"), bits).alias("block"),
                         _earlier(F.col("point"), F.lit(0).cast("long"), F.lit(total).cast("long"), bits).alias("slot"))


def mixed_pieces(placed: DataFrame, block_words: int = 4096) -> DataFrame:
    """The mix of :func:`shuffled_documents`: pieces of documents, to be read by slot and place.

    Columns: slot, place (words before it in the slot), the row's key, doc_id, source, start and length in words.
    """
    total = F.floor("target")
    rounds = F.ceil(total / F.col("source_size"))
    copies = placed.where((F.col("size") > 0) & (total > F.col("before"))) \
                   .select("*", F.explode(F.sequence(F.lit(0).cast("long"), rounds - 1)).alias("round")) \
                   .withColumn("first", F.col("round") * F.col("source_size") + F.col("before")) \
                   .withColumn("last", F.least(F.col("first") + F.col("size"), total) - 1).where("first <= last")
    cut = copies.select("*", F.explode(F.sequence(F.floor(F.col("first") / block_words), F.floor(F.col("last") / block_words))).alias("block"))
    begin = F.greatest("first", F.col("block") * block_words)
    end = F.least(F.col("last") + 1, (F.col("block") + 1) * block_words)
    pieces = cut.select(*ROW, "doc_id", "source", "block", (begin - F.col("block") * block_words).alias("place"),
                        (begin - F.col("first")).alias("start"), (end - begin).alias("length"))
    slots = schedule(placed.select("source_no", "target").distinct(), block_words)
    return pieces.join(slots, ["source_no", "block"]).select("slot", "place", *ROW, "doc_id", "source", "start", "length")


def repeating_weights(documents: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """(source, weight) of all sources: in the order of their names, null last, they get ``weights`` by turns."""
    numbered = documents.select("source").distinct().withColumn(
        "i", F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(F.col("source").asc_nulls_last())) - 1)
    return numbered.select("source", F.element_at(F.array(*map(F.lit, weights)), (F.col("i") % len(weights) + 1).cast("int")).alias("weight"))


def taken_words(placed: DataFrame, pieces: DataFrame) -> DataFrame:
    """``placed`` with taken: how many words of every document are in the mix, repeats counted."""
    taken = pieces.groupBy(*ROW).agg(F.sum("length").alias("taken"))
    return placed.join(taken, ROW, "left").withColumn("taken", F.coalesce("taken", F.lit(0)))


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix takes that holds half as many words again as the corpus."""
    documents = read_table(spark, tables_dir, "documents")
    placed = shuffled_documents(spark, documents, repeating_weights(documents))
    return taken_words(placed, mixed_pieces(placed)).select("doc_id", "size", "source_size", "target", "taken")
