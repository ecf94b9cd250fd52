"""Find stretches in which a text repeats itself word for word, and collapse them to one period.

A run of period q is a stretch of at least ``MIN_PERIODS * q`` and ``MIN_WORDS`` words in which
every word equals the one q places before. Texts are read as diagonals: a word that occurred
``lag`` words earlier makes the match on diagonal ``lag`` one word longer. Where the next word
breaks the match, the diagonal ends, and it is a run if it has become long enough.

Following every earlier occurrence would take time with the square of a frequent word's count.
Only few can matter, though. On the diagonals from q to 1.5 q it is enough to look at words
whose next 3 q - 1 words occurred before as well, and there at the latest occurrence: had a run
an occurrence nearer than its period, its period would be smaller. So a word makes at most one
match longer in each of these bands, and the time grows with n log n. As longer stretches recur
only where shorter ones do, most texts are done after the first band.

Words are stretches without the blanks 0x20 and 0x09 to 0x0D and are compared by 64-bit hashes.
Odd input: null, empty and blank texts have no runs and collapse to an empty text; ids may be null or
repeat, each row stands for itself; other columns are ignored.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncscope.llm.shared import gram_hashes, small_batches, text_hashes

MIN_WORDS = 6
MIN_PERIODS = 4
FIRST_CONTEXT = 4  # words that recur together in every run, whatever its period
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _bands(words: int):
    """(context, shortest, longest period) for all periods that fit into a number of words.

    A context of two to three periods recurs within every run of four, and never nearer than a period.
    """
    context, low = FIRST_CONTEXT, 1
    while MIN_PERIODS * low <= words:
        yield context, low, context // 2
        low = context // 2 + 1
        context = 3 * low


def _latest_occurrences(keys: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For places in ascending order: how far back the same key occurred last (0: never), and whether it occurs twice."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    lags = np.zeros(len(places), np.int64)
    lags[order[1:][same]] = np.diff(places[order])[same]
    twice = np.zeros(len(places), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    return lags, twice


def find_runs(words: np.ndarray, contexts: np.ndarray | None = None) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of an array of word hashes, by start, then period.

    contexts: hashes of the runs of FIRST_CONTEXT words, where they are known.
    """
    found, places = [], np.arange(max(0, len(words) - FIRST_CONTEXT + 1))
    for context, low, high in _bands(len(words)):
        places = places[places <= len(words) - context]
        if not len(places):
            break
        hashes = contexts if context == FIRST_CONTEXT and contexts is not None else gram_hashes(words, context)
        lags, twice = _latest_occurrences(hashes[places], places)
        on_band = (lags >= low) & (lags <= high)
        at, lag = places[on_band], lags[on_band]
        # A diagonal goes on while the next word has the same lag, and ends where it doesn't.
        first = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (np.diff(lag) != 0)])) if len(at) else at
        last = np.concatenate([first[1:], [len(at)]])[:len(first)] - 1
        start, period = at[first] - lag[first], lag[first]
        length = at[last] + context - start
        enough = length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
        found += zip(start[enough].tolist(), length[enough].tolist(), period[enough].tolist())
        places = places[twice]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    """The words of ``text`` joined by single blanks, without those that only repeat a run's first period."""
    words = text.split()
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


def _strength(run: tuple[int, int, int]):
    start, length, period = run
    return Fraction(length, period), -start, -period


def collapse_runs(documents: DataFrame) -> DataFrame:
    """For every row of ``documents`` (doc_id, text): its runs, the strongest one and the collapsed text.

    ``strongest`` has the most periods, then the smallest start and period; it is null where there is no run.
    """
    def read(batches):
        for batch in small_batches(batches):
            texts = [text or b"" for text in batch.column("text").to_pylist()]
            runs = [find_runs(words, contexts) if len(words) >= MIN_WORDS else []
                    for words, contexts in text_hashes(texts, FIRST_CONTEXT)]
            named = [[dict(zip(("start", "length", "period"), run)) for run in found] for found in runs]
            best = [dict(zip(("start", "length", "period"), max(found, key=_strength))) if found else None for found in runs]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(named, pa.list_(RUN)), pa.array(best, RUN),
                 pa.array([collapsed(text, found) for text, found in zip(texts, runs)], pa.binary())],
                ["doc_id", "runs", "strongest", "text"])

    run = "struct<start: bigint, length: bigint, period: bigint>"
    narrow = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return narrow.mapInArrow(read, f"doc_id long, runs array<{run}>, strongest {run}, text binary") \
                 .withColumn("text", F.col("text").cast("string"))


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document the number of its runs, the strongest one, and digests of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    best = F.col("strongest")
    return collapse_runs(documents).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best.start.alias("start"), best.length.alias("length"),
        best.period.alias("period"), F.floor(best.length * 1000 / best.period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"))
