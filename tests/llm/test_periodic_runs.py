"""Runs of repeated words against a search over all periods, and the collapsed texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from syncscope.llm.periodic_runs import collapse_runs, find_runs, run_digests


def all_runs(words):
    """Every maximal stretch of four periods and six words or more whose smallest period it is."""
    found, n = {}, len(words)
    for q in range(1, n // 4 + 1):
        start = 0
        while start + q < n:
            end = start + q
            while end < n and words[end] == words[end - q]:
                end += 1
            if end - start >= max(6, 4 * q):
                found.setdefault((start, end - start), q)  # smaller periods come first
            start = end - q + 1
    return sorted(((s, length, q) for (s, length), q in found.items()), key=lambda r: (r[0], r[2]))


def periodic(draw, letters):
    words = []
    while len(words) < draw.randint(1, 150):
        unit = [draw.choice(letters) for _ in range(draw.randint(1, 14))]
        words += (unit * draw.randint(1, 8))[:draw.randint(1, 90)]
    return words


def test_runs_match_a_search_over_all_periods():
    draw = random.Random(7)
    hits = 0
    for trial in range(3000):
        words = periodic(draw, "ab" if trial % 3 == 0 else "abcdefgh" if trial % 3 == 1 else "abcdefghijklmnopqrstuvwxyz")
        hashes = np.array([hash(("w", w)) for w in words], np.int64).view(np.uint64)
        expected = all_runs(words)
        assert find_runs(hashes) == expected, words
        hits += len(expected)
    assert hits > 1000


def test_long_periods_and_long_texts():
    draw = np.random.default_rng(1)
    unit = draw.integers(0, 1 << 60, 5000).astype(np.uint64)
    words = np.concatenate([draw.integers(0, 1 << 60, 777).astype(np.uint64), np.tile(unit, 5)[:20_001], np.zeros(300_000, np.uint64)])
    assert find_runs(words) == [(777, 20_001, 5000), (20_778, 300_000, 1)]


def test_texts_collapse_to_one_period(spark):
    rows = [(1, "so it goes " * 5 + "on", "k"), (2, "a\n\tb  c", "k"), (3, None, "k"), (4, " \n", "k"), (5, "x " * 6, "k"), (5, "x " * 5, "k"),
            (None, "é ü " * 4 + "é é é é é é", "k")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.strongest and tuple(r.strongest), r.text) for r in collapse_runs(documents).collect()), key=str)
    assert got == sorted([(1, [(0, 15, 3)], (0, 15, 3), "so it goes on"), (2, [], None, "a b c"), (3, [], None, ""), (4, [], None, ""),
                          (5, [(0, 6, 1)], (0, 6, 1), "x"), (5, [], None, "x x x x x"),
                          (None, [(0, 9, 2), (8, 6, 1)], (8, 6, 1), "é ü")], key=str)
    digests = {r.doc_id: r for r in run_digests(documents).collect()}
    assert digests[1].exponent_milli == 5000 and digests[3].n_runs == 0 and digests[3].start is None
    assert digests[3].runs_sha256 == digests[3].collapsed_sha256 == digests[2].runs_sha256
    assert run_digests(documents.where(F.lit(False))).count() == 0
