"""Remove repeated passages: stretches of text that an earlier place of the corpus already holds.

Prose often keeps whole paragraphs in one physical line and a copied passage may start in
the middle of it. Lines are therefore taken as running lines of LINE_WORDS words that start
at every word. Of every window of consecutive line hashes the smallest is a fingerprint
(winnowing). The window is chosen so that two places which share ``min_words`` words or
more are certain to share a fingerprint.

1. Fingerprints of all documents are grouped by hash; the first place of each (by doc_id)
   is kept as the original.
2. Each original sends the hashes of the words around it to the later places.
3. A later place extends the match word by word both ways. If the match spans
   ``min_words`` words or more, its words are deleted.
4. Later places may share more with each other than with the original, for example if the
   original has a word changed. So runs of ``min_words`` words that the original doesn't hold
   are hashed and grouped, and all but the first place of each are deleted. Copies of a run
   share its smallest line hash, so only runs whose smallest one is at a later place count.

A word is therefore deleted exactly if it lies in a run of ``min_words`` words that an earlier
place holds. No pairs of later places are formed.

Odd input: null and empty texts are kept as they are. A passage that repeats within one
document is deleted there too. Rows that repeat both id and text are one document and stay
equal. Null ids count as the latest documents' ids. Blanks around the deleted words that belong
to the kept words stay. Other columns are returned unchanged, whatever their names.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncscope.llm.shared import flagged, gram_hashes, held_rows, key_bitmap, read_table, small_batches, stored, text_hashes

LINE_WORDS = 8


def smallest(hashes: np.ndarray, window: int) -> np.ndarray:
    """The smallest of every ``window`` consecutive hashes."""
    if len(hashes) < window:
        return hashes[:0]
    low, span = hashes, 1
    while span * 2 <= window:  # minima of doubled spans, then of two spans that cover the window
        low, span = np.minimum(low[:-span], low[span:]), span * 2
    rest = window - span
    return np.minimum(low[:len(low) - rest], low[rest:]) if rest else low


def fingerprints(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions of the last smallest hash of every ``window`` consecutive ones."""
    if len(hashes) < window:
        return np.zeros(0, np.int64)
    low = smallest(hashes, window)
    # A hash is a fingerprint if it equals the minimum of some window that holds it; equal
    # hashes are equal lines, so a tie selects both places alike in every copy.
    padded = np.concatenate([np.zeros(window - 1, np.uint64), low, np.zeros(window - 1, np.uint64)])
    high, span = padded, 1
    while span * 2 <= window:
        high, span = np.maximum(high[:-span], high[span:]), span * 2
    rest = window - span
    high = np.maximum(high[:len(high) - rest], high[rest:]) if rest else high
    return np.flatnonzero(hashes <= high)


def _covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` positions, whether one of the stretches from start to end holds it."""
    return np.cumsum(np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1))[:n] > 0


def cut_words(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, int]:
    """``text`` without the words from each start to its end and the blanks that follow them, and how many these are."""
    raw = np.frombuffer(text, np.uint8)
    word = ~((raw == 32) | ((raw >= 9) & (raw <= 13)))
    first = np.flatnonzero(word & ~np.concatenate([[False], word[:-1]]))
    gone = _covered(starts, ends, len(first))
    index = np.cumsum(np.bincount(first, minlength=len(raw))) - 1  # the word that each byte is in or follows
    return raw[(index < 0) | ~gone[np.maximum(index, 0)]].tobytes(), int(gone.sum())


def _surroundings(words: np.ndarray, places: np.ndarray, before: int, after: int, blank: int) -> np.ndarray:
    """A row for each place: the ``before`` words ahead of it and the ``after`` words from it on.

    ``blank``, 0 or 1, stands where the text has no words.
    """
    padded = np.full(before + len(words) + after, blank, np.uint32)
    padded[before:before + len(words)] = np.maximum(words.astype(np.uint32), 2)
    return np.lib.stride_tricks.sliding_window_view(padded, before + after)[places]


def _leading(same: np.ndarray) -> np.ndarray:
    """How many values at the start of each row are true."""
    return np.where(same.all(axis=1), same.shape[1], same.argmin(axis=1))


def _by_row(lists: pa.ListArray) -> tuple[pa.StructArray, np.ndarray]:
    """All items of a column of lists, and where those of each row end."""
    return lists.flatten(), np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))


def _join_firsts(places: DataFrame, firsts: DataFrame, key: str, often: DataFrame) -> DataFrame:
    """``places`` joined with the one row of ``firsts`` for their key.

    A key that makes up a thousandth of all places would fill one task. ``often`` holds these, fewer than a thousand.
    """
    is_often = F.col(key).isin([row[0] for row in often.select(key).collect()])
    return (places.where(~is_often).join(firsts, key)
                  .unionByName(places.where(is_often).join(F.broadcast(firsts.where(is_often)), key)))


def remove_repeated_passages(spark: SparkSession, documents: DataFrame, min_words: int = 50) -> DataFrame:
    """``documents`` with repeated passages cut out of ``text``, and n_removed_words added."""
    window = min_words - LINE_WORDS + 1
    before, after = window, min_words

    keyed = documents.withColumn("__key", F.xxhash64("doc_id", "text"))
    narrow = keyed.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("__key").alias("key"),
                          F.col("text").cast("binary").alias("text"))

    def mark(batches):
        for batch in small_batches(batches):
            rows, places, lines = [], [], []
            for i, (_, hashes) in enumerate(text_hashes(batch.column("text").to_pylist(), LINE_WORDS)):
                found = fingerprints(hashes, window)
                rows.append(np.full(len(found), i))
                places.append(found)
                lines.append(hashes[found].view(np.int64))
            if rows:
                taken = batch.select(["doc_id", "key"]).take(pa.array(np.concatenate(rows)))
                yield pa.RecordBatch.from_arrays(
                    [*taken.columns, pa.array(np.concatenate(places)), pa.array(np.concatenate(lines))],
                    ["doc_id", "key", "pos", "line"])

    marks = stored(spark, narrow.mapInArrow(mark, "doc_id long, key long, pos long, line long"), "passage-marks")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key", "pos")
    originals = (marks.groupBy("line").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.count(F.lit(1)).alias("n"))
                      .where("first != last").select("line", "first", "n"))
    originals = stored(spark, originals, "passage-originals")

    def surround(batches):
        for batch in small_batches(batches):
            items, ends = _by_row(batch.column("wanted"))
            places = np.split(items.field("pos").to_numpy(), ends[:-1])
            found = np.concatenate([_surroundings(words, at, before, after, 0)
                                    for (words, _), at in zip(text_hashes(batch.column("text").to_pylist()), places)])
            around = pa.array([row.tobytes() for row in found], pa.binary())
            yield pa.RecordBatch.from_arrays([items.field("line"), around], ["line", "around"])

    wanted = (originals.select(F.col("first.key").alias("key"), F.struct(F.col("first.pos").alias("pos"), "line").alias("w"))
                       .groupBy("key").agg(F.collect_list("w").alias("wanted")))
    sources = held_rows(narrow, key_bitmap(wanted, "key"), "key").dropDuplicates(["key"])
    around = sources.join(wanted, "key").select("text", "wanted") \
                    .mapInArrow(surround, "line long, around binary")

    around = stored(spark, around.join(originals.select("line", "first"), "line"), "passage-surroundings")
    later = _join_firsts(marks, around, "line", originals.where(F.col("n") * 1000 > marks.count())) \
        .where(~F.struct("key", "pos").eqNullSafe(F.struct("first.key", "first.pos")))
    matches = stored(spark, later.groupBy("key").agg(F.collect_list(F.struct("pos", "around")).alias("places")),
                     "passage-matches")

    def compare(batches):
        """Stretches that the original holds (run is null), and runs that it doesn't hold but other later places may."""
        for batch in small_batches(batches):
            rows, starts, ends, runs = [], [], [], []
            items, last = _by_row(batch.column("places"))
            places, first = items.field("pos").to_numpy(), 0
            for i, (words, hashes) in enumerate(text_hashes(batch.column("text").to_pylist(), min_words)):
                at, around = places[first:last[i]], items.field("around")[first:last[i]]
                theirs = np.frombuffer(b"".join(around.to_pylist()), np.uint32).reshape(len(at), -1)
                same, first = theirs == _surroundings(words, at, before, after, 1), last[i]
                left, right = _leading(same[:, before - 1::-1]), _leading(same[:, before:])
                long = left + right >= min_words
                start, end = (at - left)[long], (at + right)[long]
                lines = gram_hashes(words, LINE_WORDS)
                unsettled = np.isin(smallest(lines, window), lines[at]) & ~_covered(start, end - min_words + 1, len(hashes))
                edges = np.flatnonzero(np.diff(_covered(start, end, len(words)), prepend=False, append=False))
                open_runs = np.flatnonzero(unsettled)
                rows.append(np.full(len(edges) // 2 + len(open_runs), i))
                starts += [edges[::2], open_runs]
                ends += [edges[1::2], open_runs + min_words]
                runs += [pa.nulls(len(edges) // 2, pa.int64()), pa.array(hashes[open_runs].view(np.int64))]
            if rows:
                taken = batch.select(["doc_id", "key"]).take(pa.array(np.concatenate(rows)))
                yield pa.RecordBatch.from_arrays(
                    [*taken.columns, pa.array(np.concatenate(starts)), pa.array(np.concatenate(ends)), pa.concat_arrays(runs)],
                    ["doc_id", "key", "pos", "end", "run"])

    touched = held_rows(narrow, key_bitmap(matches, "key"), "key").dropDuplicates(["key"])
    stretches = stored(spark, touched.join(matches, "key").select("doc_id", "key", "text", "places")
                                     .mapInArrow(compare, "doc_id long, key long, pos long, end long, run long"), "passage-stretches")
    runs = stretches.where("run is not null")
    repeated = (runs.groupBy("run").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.count(F.lit(1)).alias("n"))
                    .where("first != last").select("run", "first", "n"))
    repeated = stored(spark, repeated, "passage-runs")
    copies = _join_firsts(runs, repeated, "run", repeated.where(F.col("n") * 1000 > runs.count())) \
        .where(~F.struct("key", "pos").eqNullSafe(F.struct("first.key", "first.pos")))
    spans = (stretches.where("run is null").select("key", "pos", "end").unionByName(copies.select("key", "pos", "end"))
                      .groupBy(F.col("key").alias("__key")).agg(F.collect_list(F.struct("pos", "end")).alias("__spans")))
    spans = stored(spark, spans, "passage-spans")

    @F.arrow_udf("struct<text: binary, n: bigint>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        items, last = _by_row(spans)
        starts, ends = (np.split(items.field(name).to_numpy(), last[:-1]) for name in ("pos", "end"))
        done = [cut_words(text, *found) if len(found[0]) else (text, 0) for text, *found in zip(texts.to_pylist(), starts, ends)]
        return pa.StructArray.from_arrays([pa.array([text for text, _ in done], pa.binary()),
                                           pa.array([n for _, n in done], pa.int64())], ["text", "n"])

    maybe = flagged(keyed, key_bitmap(spans, "__key"), "__key", "__maybe")
    kept = [c for c in documents.columns if c != "n_removed_words"]
    untouched = maybe.where(~F.col("__maybe")).select(*kept, F.lit(0).cast("long").alias("n_removed_words"))
    # Called deterministic, the function would be copied into a caller's filter on the text, and run once more in a second Python process.
    cleaned = maybe.where("__maybe").join(spans, "__key", "left") \
                   .withColumn("__cut", cut.asNondeterministic()(F.col("text").cast("binary"), F.col("__spans"))).select(
        *[F.col("__cut.text").cast("string").alias("text") if c == "text" else F.col(f"`{c}`") for c in kept],
        F.col("__cut.n").alias("n_removed_words"))
    return untouched.unionByName(cleaned)


def remove_repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's id, its text without passages that an earlier document holds, and the number of words cut."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(spark, documents)
