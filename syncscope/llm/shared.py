"""Helpers shared by the corpus operators: table reading, short batches, word hashes and key bitmaps."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncscope.plans.storage import stored

__all__ = ["bitmap_holds", "flagged", "gram_hashes", "held_rows", "key_bitmap", "read_table", "small_batches", "stored", "text_hashes"]

BITMAP_BITS = 1 << 25
PART_BITS = 1 << 15
GROUP_BYTES = 200_000
MIXER = np.uint64(0x9E3779B97F4A7C15)
IN_WORD = np.array([byte != 32 and not 9 <= byte <= 13 for byte in range(256)])
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table of the corpus, read by Spark from ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def small_batches(batches: Iterable[pa.RecordBatch], column: str = "text", rows: int = 500,
                  size: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Batches cut into parts of at most ``rows`` rows and ``size`` bytes of ``column`` (or one longer text).

    What a step builds for one part is freed before the next, so long texts don't add up.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(lengths, dtype=np.int64), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            fitting = int(np.searchsorted(ends, before + size, "right")) - start
            taken = min(max(fitting, 1), rows)
            yield batch.slice(start, taken)
            start += taken
        pa.default_memory_pool().release_unused()  # workers live on for later stages


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes of pairs of values, order included; as many as the shorter array has."""
    n = min(len(first), len(second))
    out = first[:n] * MIXER
    out ^= out >> np.uint64(32)
    out += second[:n]
    out *= MIXER
    out ^= out >> np.uint64(29)
    return out


def _word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where every word of ``text`` starts, and its hash.

    Words of up to 16 bytes are read as two numbers each, for the whole text at once.
    """
    raw = np.frombuffer(text + bytes(16), np.uint8)
    word = np.zeros(len(text) + 2, bool)
    word[1:-1] = IN_WORD[raw[:-16]]
    edges = np.flatnonzero(word[1:] != word[:-1])
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    eight_bytes = np.ndarray(len(raw) - 7, np.uint64, raw, 0, (1,))  # those from every byte on
    low = eight_bytes[starts] & FIRST_BYTES[np.minimum(sizes, 8)]
    high = eight_bytes[starts + 8] & FIRST_BYTES[np.clip(sizes - 8, 0, 8)]
    out = _joined(_joined(sizes.astype(np.uint64), low), high)
    for i in np.flatnonzero(sizes > 16):
        out[i] = xxhash.xxh64_intdigest(text[starts[i]:starts[i] + sizes[i]])
    return starts, out


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words, put together from runs of 1, 2, 4 ... words."""
    run, width, out, done = words, 1, None, 0
    while width <= size:
        if size & width:
            out = run if out is None else _joined(out, run[done:])
            done += width
        width *= 2
        if width <= size:
            run = _joined(run, run[width // 2:])
    return out


def text_hashes(texts: Iterable[bytes | None], size: int = 1) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, the hashes of its words and of its runs of ``size`` words.

    Words end at the blanks 0x20 and 0x09 to 0x0D. Texts are hashed in groups of about
    GROUP_BYTES, which spares short ones the fixed cost of array operations.
    """
    def hashed(group: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        starts, words = _word_hashes(b" ".join(group))
        runs, first = gram_hashes(words, size), 0
        for last in np.searchsorted(starts, np.cumsum([len(text) + 1 for text in group])).tolist():
            yield words[first:last], runs[first:max(first, last - size + 1)]
            first = last

    group, held = [], 0
    for text in texts:
        group.append(text or b"")
        held += len(group[-1])
        if held >= GROUP_BYTES:
            yield from hashed(group)
            group, held = [], 0
    if group:
        yield from hashed(group)


def key_bitmap(keys: DataFrame, column: str) -> np.ndarray:
    """A bitmap of fixed size (4 MB) that holds at least the given 64-bit keys.

    It thins out a table before a join. With very many keys it fills up and lets more rows
    through, which costs time but never a result.
    """
    slot = F.pmod(F.col(column), F.lit(BITMAP_BITS)) + 1
    parts = (keys.select(slot.alias("slot"))
                 .groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
                 .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect())
    out = np.zeros((BITMAP_BITS // PART_BITS, PART_BITS // 8), np.uint8)
    for bucket, bits in parts:
        out[bucket - 1] = np.frombuffer(bits, np.uint8)
    return out.reshape(-1)


def bitmap_holds(bitmap: np.ndarray, keys: pa.Array) -> pa.Array:
    """For each key, whether it may be among the keys of a :func:`key_bitmap`."""
    slot = np.mod(keys.to_numpy(zero_copy_only=False), BITMAP_BITS)
    return pa.array((bitmap[slot >> 3] >> (slot & 7) & 1).astype(bool))


def flagged(rows: DataFrame, bitmap: np.ndarray, key: str | Column, flag: str) -> DataFrame:
    """``rows`` with the column ``flag``: :func:`bitmap_holds` for a key without nulls.

    The bitmap is joined as a small table. A Python function would hold a second Python process in tasks that have one.
    A task makes that table, as Spark's driver would keep the memory it takes to read Arrow data.
    """
    spark = rows.sparkSession
    shared = spark.sparkContext.broadcast(bitmap)

    def words(batches):
        for batch in batches:
            held = shared.value.view(np.int64).reshape(-1, PART_BITS // 64)[batch.column("id").to_numpy()]
            lists = pa.ListArray.from_arrays(np.arange(0, held.size + 1, held.shape[1], dtype=np.int32), held.reshape(-1))
            yield pa.RecordBatch.from_arrays([batch.column("id"), lists], ["__part", "__words"])

    table = spark.range(0, BITMAP_BITS // PART_BITS, 1, 1).mapInArrow(words, "__part long, __words array<long>")
    slot = F.pmod(F.col(key) if isinstance(key, str) else key, F.lit(BITMAP_BITS))
    word = F.get("__words", F.pmod(F.floor(F.col("__slot") / 64), F.lit(PART_BITS // 64)).cast("int"))
    return (rows.withColumn("__slot", slot).withColumn("__part", F.shiftright("__slot", PART_BITS.bit_length() - 1))
                .join(F.broadcast(table), "__part")
                .withColumn(flag, F.getbit(word, F.pmod("__slot", F.lit(64)).cast("int")) == 1).drop("__slot", "__part", "__words"))


def held_rows(rows: DataFrame, bitmap: np.ndarray, key: str | Column) -> DataFrame:
    """The ``rows`` whose key may be in the bitmap."""
    return flagged(rows, bitmap, key, "__held").where("__held").drop("__held")
