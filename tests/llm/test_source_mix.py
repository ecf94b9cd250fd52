"""The source mix against targets worked out step by step, and its schedule against a sorted van der Corput sequence."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from syncscope.llm.source_mix import mixed_pieces, repeating_weights, schedule, shuffled_documents, taken_words

SCHEMA = "doc_id long, text string, source string, size string"


def targets(sizes, weights, share, most):
    """Share by weight, cap, and share the excess again until nothing is above its cap."""
    out, full = dict.fromkeys(sizes, 0.0), set()
    while True:
        rest = share * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        whole = sum(weights[s] for s in sizes if s not in full)
        for s in sizes:
            out[s] = most * sizes[s] if s in full else rest * weights[s] / whole
        above = {s for s in sizes if s not in full and out[s] > most * sizes[s]}
        if not above:
            return out
        full |= above


@pytest.fixture(scope="module")
def corpus(spark):
    draw = random.Random(1)
    rows = [(i, " ".join("w" * draw.randint(1, 40)), draw.choice(["a", "b", "b", "b", "b", "é", None]), "x") for i in range(700)]
    rows += [(900, None, "a", "x"), (901, " \n", "empty", "x"), (902, "long " * 5000, "b", "x"), (5, "again", "a", "x"), (5, "again", "a", "x")]
    return rows, spark.createDataFrame(rows, SCHEMA)


def test_sources_meet_their_targets(spark, corpus):
    rows, documents = corpus
    placed = shuffled_documents(spark, documents, repeating_weights(documents))
    got = taken_words(placed, mixed_pieces(placed, 64)).collect()
    sizes = Counter()
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    names = sorted((s for s in sizes if s is not None)) + [None]
    expected = targets(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}, 1.5, 2)
    taken = Counter()
    for r in got:
        assert 0 <= r.taken <= 2 * r.size and r.source_size == sizes[r.source] and r.target == pytest.approx(expected[r.source])
        taken[r.source] += r.taken
    assert all(expected[s] - 1.01 < taken[s] <= expected[s] + 0.01 for s in sizes)
    assert sorted((r.doc_id, r.size) for r in got) == sorted((i, len((t or "").split())) for i, t, _, _ in rows)


def test_pieces_fill_equal_blocks_and_the_mix_is_even_throughout(spark, corpus):
    _, documents = corpus
    placed = shuffled_documents(spark, documents, repeating_weights(documents))
    pieces = mixed_pieces(placed, 64).collect()
    assert sorted(pieces) == sorted(mixed_pieces(shuffled_documents(spark, documents, repeating_weights(documents)), 64).collect())
    slots = defaultdict(list)
    for p in pieces:
        slots[p.slot].append(p)
    assert set(slots) == set(range(len(slots)))
    for found in slots.values():
        assert len({p.source_no for p in found}) == 1
        at = 0
        for p in sorted(found, key=lambda p: p.place):
            assert p.place == at
            at += p.length
        assert at <= 64
    order = [slots[s][0].source for s in range(len(slots))]
    share = {s: n / len(order) for s, n in Counter(order).items()}
    for end in range(1, len(order)):  # every start of the mix holds each source in proportion
        part = Counter(order[:end])
        assert all(abs(part[s] - end * share[s]) < 8 for s in share)


def test_the_schedule_ranks_points_like_a_sorted_sequence(spark):
    blocks = [5, 0, 1, 77, 20]
    sources = spark.createDataFrame([(i, 10.0 * n) for i, n in enumerate(blocks)], "source_no int, target double")
    bits, owner = (sum(blocks) - 1).bit_length(), [i for i, n in enumerate(blocks) for _ in range(n)]
    visited = sorted(range(sum(blocks)), key=lambda x: int(f"{x:0{bits}b}"[::-1], 2))
    seen, expected = Counter(), set()
    for slot, point in enumerate(visited):
        expected.add((owner[point], seen[owner[point]], slot))
        seen[owner[point]] += 1
    assert {tuple(r) for r in schedule(sources, 10).collect()} == expected


def test_empty_tables_and_texts_without_words_give_an_empty_mix(spark, corpus):
    _, documents = corpus
    for rows in (documents.where(F.lit(False)), documents.where("doc_id in (900, 901)")):
        placed = shuffled_documents(spark, rows, repeating_weights(rows))
        assert mixed_pieces(placed).count() == 0 and taken_words(placed, mixed_pieces(placed)).count() == rows.count()
