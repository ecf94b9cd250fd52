"""Near-duplicate join: documents whose word n-gram sets have a high Jaccard similarity.

Prefix filtering: order every set from the rarest n-gram to the most frequent. Two sets
that overlap enough must share an n-gram within their first few (the prefix), so only
documents that meet on a prefix n-gram are compared. Each such pair must then pass

* a length filter (the sizes alone allow the similarity),
* a positional filter (so do the places of the shared n-gram),
* a suffix filter: cut the hashes into RANGES ranges. Where one set has an odd count and the
  other an even one, an n-gram is missing from one of them, which bounds the overlap,

and is verified once on the whole sets. The filters need 256 bytes a document, so whole sets
are built and shuffled only for documents that are left in a pair.

Rarity comes from a table of 2^20 counters over all documents. Any fixed order is exact;
the counters only keep frequent n-grams out of the prefixes.

The result is the connected components of the links, which needs no pair within a
component. Large groups of near copies therefore cost little: members are first compared
with one member of the group's largest component, n-grams whose documents have all come
together are left out from then on, and every pair that is still in different components
is compared at the end, in blocks where many share an n-gram. No link
between components is lost.

Odd input: a null, empty or blank text has an empty set and links with nothing. Equal sets
count as one class, so exact copies are never paired. Rows may repeat ids; a null id is
never a component's smallest id while another member has one. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncscope.llm.shared import bitmap_holds, flagged, gram_hashes, held_rows, key_bitmap, read_table, small_batches, stored, text_hashes
from syncscope.operators.graph import connected_components

COUNTERS = 1 << 20
COUNTS_TOGETHER = 8
RANGES = 2048
PAIRS_PER_POSTING = 4
SMALL_GROUP = 32  # classes with one n-gram that are joined row by row
BLOCK_CLASSES = 1000


def shingle_sets(texts: Iterable[bytes | None], size: int) -> Iterator[np.ndarray]:
    """For each text, sorted distinct hashes of the runs of ``size`` words; a shorter text is one run."""
    # lower() changes A-Z only
    for words, runs in text_hashes(((text or b"").lower() for text in texts), size):
        yield np.unique(runs) if len(words) >= size else gram_hashes(words, len(words)) if len(words) else words


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Iterator[bytes | None]]]:
    """Short batches, each with its texts one by one."""
    for part in small_batches(batches):
        yield part, (text.as_py() for text in part.column("text"))


def _frequencies(spark: SparkSession, documents: DataFrame, size: int) -> np.ndarray:
    """How often the n-grams of each of COUNTERS hash slots occur, over all documents."""

    def count(batches):
        total, waiting, held = np.zeros(COUNTERS, np.int64), [], 0
        for _, texts in _texts(batches):
            for found in shingle_sets(texts, size):
                waiting.append(found % np.uint64(COUNTERS))
                held += len(waiting[-1])
                if held > 500_000:
                    total += np.bincount(np.concatenate(waiting).astype(np.int64), minlength=COUNTERS)
                    waiting, held = [], 0
        if held:
            total += np.bincount(np.concatenate(waiting).astype(np.int64), minlength=COUNTERS)
        yield pa.RecordBatch.from_pydict({"counts": [total.astype(np.uint32).tobytes()]})

    def add(batches):
        total = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for counts in batch.column("counts"):
                total = total + np.frombuffer(counts.as_buffer(), np.uint32)
        yield pa.RecordBatch.from_pydict({"counts": [total.tobytes()]})

    texts = documents.select(F.col("text").cast("binary").alias("text"))
    parts, tasks = texts.mapInArrow(count, "counts binary"), texts.rdd.getNumPartitions()
    while tasks > 1:  # added up in steps, so that no task and not the driver holds the counts of all
        tasks = -(-tasks // COUNTS_TOGETHER)
        parts = parts.repartition(tasks).mapInArrow(add, "counts binary")
    found = parts.first()
    return np.frombuffer(found.counts, np.uint32) if found else np.zeros(COUNTERS, np.uint32)


def _features(spark: SparkSession, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Per row: its key, the set's size, 128-bit fingerprint and parities, and the rare-first prefix."""
    counts = spark.sparkContext.broadcast(_frequencies(spark, documents, size))

    def describe(batches):
        for batch, texts in _texts(batches):
            sizes, marks, parities, prefixes = [], [], [], []
            for found in shingle_sets(texts, size):
                n = len(found)
                kept = n - (percent * n + 99) // 100 + 1 if n else 0
                order = np.lexsort((found, counts.value[(found % np.uint64(COUNTERS)).astype(np.int64)]))[:kept]
                sizes.append(n)
                marks.append(xxhash.xxh128_digest(found.tobytes()) if n else None)
                odd = np.bincount((found >> np.uint64(53)).astype(np.int64), minlength=RANGES) & 1
                parities.append(np.packbits(odd.astype(bool)).view(np.int64))
                prefixes.append(found[order].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("key"), pa.array(sizes, pa.int64()),
                 pa.array(marks, pa.binary()), pa.array(parities, pa.list_(pa.int64())),
                 pa.array(prefixes, pa.list_(pa.int64()))],
                ["doc_id", "key", "n", "mark", "parities", "prefix"])

    described = _keyed(documents).mapInArrow(
        describe, "doc_id long, key long, n long, mark binary, parities array<long>, prefix array<long>")
    return described.withColumn("row", F.monotonically_increasing_id())


def _keyed(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.col("doc_id").cast("long"), "text").alias("key"),
                            F.col("text").cast("binary").alias("text"))


def _sets(spark: SparkSession, documents: DataFrame, classes: DataFrame, size: int) -> DataFrame:
    """(cls, items): the whole sets of at least the given classes.

    A class goes by the key of its first document, so no text and no set is shuffled.
    """
    wanted = spark.sparkContext.broadcast(key_bitmap(classes, "cls"))

    def build(batches):
        # Filtered here, as a filter before this step would hold a second Python process per task.
        for batch, texts in _texts(batch.filter(bitmap_holds(wanted.value, batch.column("key"))) for batch in batches):
            items = pa.array([found.view(np.int64) for found in shingle_sets(texts, size)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("key"), items], ["cls", "items"])

    return _keyed(documents).select("key", "text").mapInArrow(build, "cls long, items array<long>")


def _needed(n, m, percent: int):
    """The least overlap of sets of n and m members at which they are similar enough."""
    return F.ceil((n + m) * percent / F.lit(100 + percent))


def _candidates(rows: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (a, b) out of (cls, n, pos, other.cls, other.n, other.pos) that pass the
    length filter and, at every n-gram where they met, the positional filter."""
    most = (F.least("pos", "other.pos") + 1
            + F.least(F.col("n") - F.col("pos") - 1, F.col("other.n") - F.col("other.pos") - 1))
    return (rows.where((F.col("cls") != F.col("other.cls"))
                       & (100 * F.least("n", "other.n") >= percent * F.greatest("n", "other.n")))
                .select(F.least("cls", "other.cls").alias("a"), F.greatest("cls", "other.cls").alias("b"),
                        (most >= _needed(F.col("n"), F.col("other.n"), percent)).alias("ok"))
                .groupBy("a", "b").agg(F.min("ok").alias("ok")).where("ok").select("a", "b"))


def _possible(pairs: DataFrame, parities: DataFrame, percent: int) -> DataFrame:
    """(a, b, possible) for every pair: whether it passes the suffix filter."""
    left = parities.select(F.col("cls").alias("a"), F.col("n").alias("n"), F.col("parities").alias("p"))
    right = parities.select(F.col("cls").alias("b"), F.col("n").alias("m"), F.col("parities").alias("q"))
    differ = F.aggregate(F.zip_with("p", "q", lambda i, j: F.bit_count(i.bitwiseXOR(j))), F.lit(0), lambda s, v: s + v)
    possible = F.col("n") + F.col("m") - differ >= 2 * _needed(F.col("n"), F.col("m"), percent)
    return pairs.join(left, "a").join(right, "b").select("a", "b", possible.alias("possible"))


def _possible_in_blocks(members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that share an n-gram, lie in different components and pass the filters.

    members: (gram, total, cls, comp, n, pos, parities). An n-gram of many classes would make a row for every two
    of them. Its classes are dealt to blocks instead, every two blocks meet as one row, and only pairs that pass leave it.
    """
    blocks = F.ceil(F.col("total") / F.lit(BLOCK_CLASSES))
    mine, other = F.pmod(F.xxhash64("cls"), F.col("blocks")), F.col("other")
    dealt = (members.withColumn("blocks", blocks).withColumn("mine", mine)
                    .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
                    .groupBy("gram", F.least("mine", other).alias("low"), F.greatest("mine", other).alias("high"))
                    .agg(F.collect_list(F.struct("mine", "cls", "comp", "n", "pos", "parities")).alias("m")))

    def compare(batches):
        for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            held = row.column("m").flatten()
            block, cls, comp, n, pos = (held.field(i).to_numpy() for i in range(5))
            parities = held.field(5).flatten().to_numpy().view(np.uint64).reshape(len(cls), -1)  # signed ones would count bits of absolute values
            within, found = row.column("low")[0] == row.column("high")[0], []
            for i in range(len(cls) - 1):
                size = n[i] + n[i + 1:]
                needed = -(-size * percent // (100 + percent))
                most = np.minimum(pos[i], pos[i + 1:]) + 1 + np.minimum(n[i] - pos[i], n[i + 1:] - pos[i + 1:]) - 1
                fits = np.flatnonzero((comp[i + 1:] != comp[i]) & (most >= needed) & (within | (block[i + 1:] != block[i])))
                differ = np.bitwise_count(parities[i] ^ parities[i + 1 + fits]).sum(axis=1)
                fits = fits[size[fits] - differ >= 2 * needed[fits]] + i + 1
                found.append(np.stack([np.minimum(cls[i], cls[fits]), np.maximum(cls[i], cls[fits])]))
            if found:
                a, b = np.concatenate(found, axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return dealt.mapInArrow(compare, "a long, b long").distinct()


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    left = sets.select(F.col("cls").alias("a"), F.col("items").alias("x"))
    right = sets.select(F.col("cls").alias("b"), F.col("items").alias("y"))
    enough = F.size(F.array_intersect("x", "y")) >= _needed(F.size("x"), F.size("y"), percent)
    return pairs.join(left, "a").join(right, "b").where(enough).select("a", "b")


def _components(spark: SparkSession, postings: DataFrame, parities: DataFrame, percent: int,
                sets_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(cls, comp) of all classes that link with another one.

    postings: (gram, cls, n, pos). parities: (cls, n, parities). sets_of: the whole sets of given classes.
    """
    checked = spark.createDataFrame([], "a long, b long, possible boolean")
    links = spark.createDataFrame([], "a long, b long")
    comps = spark.createDataFrame([], "cls long, comp long")
    rows, before, seed = postings.count(), None, 0
    labelled = postings.withColumn("comp", F.col("cls"))
    while True:
        member = F.struct(F.xxhash64("cls", "gram", F.lit(seed)).alias("draw"), "cls", "n", "pos")
        groups = stored(spark, labelled.groupBy("gram", "comp").agg(F.count(F.lit(1)).alias("c"), F.min(member).alias("other"))
                          .groupBy("gram").agg(F.sum("c").alias("total"), F.count(F.lit(1)).alias("comps"),
                                               F.max(F.struct("c", "comp", "other")).alias("top"))
                          .where("comps > 1"), "ngram-groups")
        work = groups.agg(F.sum((F.col("total") - F.col("top.c")) * F.col("total"))).first()[0]
        if not work:
            return comps
        last = before is not None and (work <= PAIRS_PER_POSTING * rows or work > 0.75 * before)
        outside = (labelled.join(groups.select("gram", "top"), "gram").where(F.col("comp") != F.col("top.comp")))
        if last:
            few = groups.where(F.col("total") <= SMALL_GROUP).select("gram")
            others = labelled.join(few, "gram").select("gram", F.col("comp").alias("other_comp"), F.struct("cls", "n", "pos").alias("other"))
            met = outside.join(others, "gram").where(F.col("comp") != F.col("other_comp"))
        else:
            met = outside.withColumn("other", F.col("top.other"))
        pairs = _candidates(met, percent).join(checked, ["a", "b"], "left_anti")
        new = _possible(pairs, parities, percent)
        if last:
            many = labelled.join(groups.where(F.col("total") > SMALL_GROUP).select("gram", "total"), "gram")
            crowded = _possible_in_blocks(many.join(parities.select("cls", "parities"), "cls"), percent)
            new = new.where("possible").unionByName(crowded.select("a", "b", F.lit(True).alias("possible"))).distinct()
        new = stored(spark, new, "ngram-pairs")
        checked, left = checked.unionByName(new), new.where("possible").select("a", "b")
        sets = sets_of(left.select(F.explode(F.array("a", "b")).alias("cls")))
        links = links.unionByName(stored(spark, _linked(left, sets, percent), "ngram-links"))
        comps = connected_components(spark, links) \
            .select(F.col("node").alias("cls"), F.col("component").alias("comp"))
        if last:
            return comps
        # An n-gram whose classes are all in one component is settled, and stays so.
        labelled = stored(spark, labelled.drop("comp").join(groups.select("gram"), "gram", "left_semi").join(comps, "cls", "left")
                                         .withColumn("comp", F.coalesce("comp", "cls")), "ngram-unsettled")
        before, seed = work, seed + 1


def near_duplicates(spark: SparkSession, documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): doc_id, n_shingles and component_id.

    Documents link when 100 * |A ∩ B| >= percent * |A ∪ B| for their sets of ``size``-word runs.
    component_id is the smallest doc_id that links reach, the row's own included. row_key is the hash
    of a row's id and text, and group_key tells groups apart even where ids repeat; it is null for an empty set.
    """
    rows = stored(spark, _features(spark, documents, size, percent), "ngram-features")
    classes = stored(spark, rows.where("n > 0").groupBy("mark")
                     .agg(F.min(F.struct("key", "row")).alias("first"), F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"))
                     .select("mark", F.col("first.key").alias("cls"), F.col("first.row").alias("row"), "doc_id", "copies"), "ngram-classes")

    copied = key_bitmap(classes.where("copies > 1").select(F.xxhash64("mark").alias("mark")), "mark")

    def one_of_each_class(rows: DataFrame) -> DataFrame:
        """``rows`` without exact copies. Only rows that may have copies are shuffled.

        A class has one row, so this join adds none. Spark would move a semi join below the lookup and shuffle all rows.
        """
        marked = flagged(rows.where("n > 0"), copied, F.xxhash64("mark"), "copied")
        return marked.where("not copied").unionByName(marked.where("copied").join(classes.select("row"), "row"))

    postings = one_of_each_class(rows).select(F.col("key").alias("cls"), "n", F.posexplode("prefix").alias("pos", "gram"))
    met = stored(spark, postings.groupBy("gram").agg(F.count(F.lit(1)).alias("c")).where("c > 1").select("gram"), "ngram-met")
    by_size = Window.partitionBy("gram").orderBy("n", "cls")
    similar = ((100 * F.lag("n").over(by_size) >= percent * F.col("n")) | (100 * F.col("n") >= percent * F.lead("n").over(by_size)))
    postings = stored(spark, held_rows(postings, key_bitmap(met, "gram"), "gram").join(met, "gram")
                      .withColumn("similar", F.coalesce(similar, F.lit(False))).where("similar").drop("similar"), "ngram-postings")

    repeated = rows.join(classes.select(F.col("cls").alias("key")), "key", "left_semi").count() > classes.count()

    def sets_of(wanted: DataFrame) -> DataFrame:
        sets = stored(spark, _sets(spark, documents, wanted, size), "ngram-sets")
        return sets.dropDuplicates(["cls"]) if repeated else sets  # some rows repeat both id and text

    parities = (one_of_each_class(held_rows(rows, key_bitmap(postings, "cls"), "key"))
                .select(F.col("key").alias("cls"), "n", "parities").join(postings.select("cls").distinct(), "cls", "left_semi"))
    comps = _components(spark, postings, stored(spark, parities, "ngram-parities"), percent, sets_of)

    named = classes.join(comps, "cls", "left").withColumn("comp", F.coalesce("comp", "cls"))
    smallest = named.groupBy("comp").agg(F.min("doc_id").alias("component_id"))
    named = named.join(smallest, "comp").select("mark", "component_id", F.col("comp").alias("group_key"))
    return (rows.join(named, "mark", "left")
                .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"),
                        F.col("key").alias("row_key"), "group_key"))


def one_of_each_group(spark: SparkSession, documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row of every group of near duplicates: the one with the smallest doc_id, null last.

    Rows are told apart by id and text, so a row doesn't go because of another with the same id. Of rows that
    repeat both, one stays. Rows without words are in no group and all stay. Columns are unchanged.
    """
    groups = stored(spark, near_duplicates(spark, documents, size, percent).where("group_key is not null")
                    .groupBy("row_key", "group_key").agg(F.first("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n")), "ngram-rows")
    first = groups.groupBy("group_key").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first"))
    first = first.select(F.col("first.row_key").alias("row_key"), F.lit(True).alias("stays"))
    marks = groups.join(first, "row_key", "left").where("stays is null or n > 1") \
                  .select(F.col("row_key").alias("__key"), F.coalesce("stays", F.lit(False)).alias("__stays"))
    marks = stored(spark, marks, "ngram-marks")
    keyed = documents.withColumn("__key", F.xxhash64(F.col("doc_id").cast("long"), "text"))
    keyed = flagged(keyed, key_bitmap(marks, "__key"), "__key", "__maybe")
    # Only rows that may be marked are shuffled.
    marked = keyed.where("__maybe").join(marks, "__key", "left")
    repeated = marked.where("__stays").dropDuplicates(["__key"])
    return keyed.where("not __maybe").select(*documents.columns) \
                .unionByName(marked.where("__stays is null").select(*documents.columns)).unionByName(repeated.select(*documents.columns))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share at least 85 % of their 4-word runs."""
    return near_duplicates(spark, read_table(spark, tables_dir, "documents"), size=4, percent=85) \
        .select("doc_id", "n_shingles", "component_id")
