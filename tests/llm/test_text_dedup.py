"""Near duplicates and repeated passages against brute force on small corpora, odd rows included."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from syncscope.llm import ngram_join, passage_dedup
from syncscope.llm.ngram_join import near_duplicates, one_of_each_group
from syncscope.llm.passage_dedup import remove_repeated_passages
from syncscope.llm.shared import bitmap_holds, flagged, key_bitmap, text_hashes

SCHEMA = "doc_id long, text string, key string"


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefgh") for _ in range(5)) for _ in range(n)]


def edited(base: list[str], seed: int, changes: int) -> str:
    draw, out = random.Random(seed), list(base)
    for i in draw.sample(range(len(out)), changes):
        out[i] = f"new{seed}x{i}"
    return " ".join(out)


def brute_force(rows, size, percent):
    """Smallest doc_id of every row's component, comparing all pairs."""
    sets = []
    for _, text, _ in rows:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    named = {}
    for (doc_id, _, _), g in zip(rows, group):
        if doc_id is not None:
            named[g] = min(named.get(g, doc_id), doc_id)
    return sorted(((r[0], len(s), named.get(g)) for r, s, g in zip(rows, sets, group)), key=str)


@pytest.mark.parametrize("percent", [80, 90])
def test_near_duplicates_match_brute_force(spark, percent):
    base = words(1, 150)
    rows = [(i, edited(base, i, i % 9), "k") for i in range(60)]  # one large group of near copies
    rows += [(100 + i, " ".join(words(i + 50, 40)), "k") for i in range(20)]
    rows += [(200, " ".join(base), "k"), (201, " ".join(base).upper(), "k"), (201, " ".join(base).upper(), "k")]
    rows += [(300, None, None), (301, "", "k"), (302, " \n\t", "k"), (303, "two words", "k"), (304, "Two  words", "k"),
             (None, "two words", "k"), (None, "alone here", "k")]
    got = near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), percent=percent)
    assert sorted((tuple(r)[:3] for r in got.collect()), key=str) == brute_force(rows, 5, percent)


def test_crowded_ngrams_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "SMALL_GROUP", 3)
    monkeypatch.setattr(ngram_join, "BLOCK_CLASSES", 7)
    monkeypatch.setattr(ngram_join, "PAIRS_PER_POSTING", 10 ** 6)  # compares all pairs at once
    base = words(3, 120)
    rows = [(i, edited(base, i % 40, 1 + i % 5), "k") for i in range(70)] + [(200 + i, edited(words(i, 30), i, 1), "k") for i in range(9)]
    got = near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), size=4, percent=85)
    expected = brute_force(rows, 4, 85)
    assert sorted((tuple(r)[:3] for r in got.collect()), key=str) == expected and 15 < len({r[2] for r in expected}) < 60


def test_later_rounds_leave_out_settled_ngrams(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "PAIRS_PER_POSTING", 0)
    left, stored = [], ngram_join.stored

    def counted(spark, rows, name):
        out = stored(spark, rows, name)
        left.extend([out.count()] if name == "ngram-unsettled" else [])
        return out

    monkeypatch.setattr(ngram_join, "stored", counted)
    near, apart = words(1, 150), words(2, 60)  # the second group shares n-grams, but too few to link
    rows = [(i, edited(near, i, 1), "k") for i in range(40)] + [(100 + i, edited(apart, i, 2), "k") for i in range(6)]
    got = near_duplicates(spark, spark.createDataFrame(rows, SCHEMA))
    assert sorted((tuple(r)[:3] for r in got.collect()), key=str) == brute_force(rows, 5, 80)
    assert len(left) > 1 and 0 < left[1] < left[0] / 4


def test_only_rows_with_possible_copies_meet_their_classes(spark, monkeypatch):
    plans, stored = {}, ngram_join.stored

    def seen(spark, rows, name):
        plans.setdefault(name, rows._jdf.queryExecution().optimizedPlan().toString())
        return stored(spark, rows, name)

    monkeypatch.setattr(ngram_join, "stored", seen)
    near_duplicates(spark, spark.createDataFrame([(i, " ".join(words(i % 5, 60)), "k") for i in range(9)], SCHEMA))
    below = re.split(r"Join \w+, \(row#", plans["ngram-met"])
    assert len(below) == 2 and "getbit" in below[1]  # the lookup comes before the join


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates(spark, spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_row_of_every_group_stays_even_where_ids_repeat(spark):
    base, other = words(1, 150), " ".join(words(2, 60))
    rows = [(5, edited(base, 1, 2), "near"), (3, " ".join(base), "first"), (3, " ".join(base), "first"), (3, other, "namesake"),
            (9, " ".join(base), "copy"), (None, " ".join(base), "unnamed"), (None, "alone here", "alone"), (4, None, "empty"), (4, None, "empty")]
    got = one_of_each_group(spark, spark.createDataFrame(rows, "doc_id int, text string, group_key string"))
    assert got.columns == ["doc_id", "text", "group_key"]
    assert sorted(r.group_key for r in got.collect()) == ["alone", "empty", "empty", "first", "namesake"]
    assert one_of_each_group(spark, got.where("doc_id < 0")).count() == 0


def test_repeated_passages_are_cut_to_their_ends_and_the_first_stays(spark):
    passage, short = " ".join(words(7, 70)), " ".join(words(8, 40))
    own = [" ".join(words(20 + i, 60)) for i in range(6)]
    rows = [(1, f"{own[0]} {passage} {own[1]}", "a"), (2, f"{own[2]}\n{passage} {own[3]}", "b"), (3, passage, "c"),
            (4, f"{own[4]} {short}", "d"), (5, f"{short} {own[5]}", "e"), (6, None, "f"), (7, "", "g"), (None, f"x {passage} y", "h")]
    got = {r.doc_id: r for r in remove_repeated_passages(spark, spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[1].text == rows[0][1] and got[4].text == rows[3][1] and got[5].text == rows[4][1]
    assert got[2].text == f"{own[2]}\n{own[3]}" and got[2].n_removed_words == 70 and got[2].key == "b"
    assert got[3].text == "" and got[None].text == "x y"
    assert got[6].text is None and got[7].text == ""


def test_a_passage_repeated_in_one_document_is_cut_there(spark):
    passage = " ".join(words(9, 300))
    rows = spark.createDataFrame([(1, f"{passage} and {passage} end", "a")], SCHEMA)
    assert remove_repeated_passages(spark, rows).first().text == f"{passage} and end"
    assert remove_repeated_passages(spark, rows.where(F.lit(False))).count() == 0


def without_repeated_runs(rows, size):
    """Every text without the words that lie in a run of ``size`` words which an earlier place holds."""
    seen, out = set(), {}
    for doc_id, text, _ in rows:
        w = text.split()
        gone = set()
        for i in range(len(w) - size + 1):
            run = tuple(w[i:i + size])
            if run in seen:
                gone.update(range(i, i + size))
            seen.add(run)
        out[doc_id] = (" ".join(word for i, word in enumerate(w) if i not in gone), len(gone))
    return out


def test_copies_of_a_passage_are_cut_when_the_first_one_is_edited(spark):
    rows = []
    for group in range(12):  # an edited first copy, then exact ones and a few edited elsewhere
        passage = words(1000 + group, 52 + 4 * group)
        for copy in range(10):
            held = list(passage)
            if copy in (0, 4, 7):
                held[len(held) // (2 + copy)] = f"new{copy}"
            own = words(5000 + 100 * group + copy, 30)
            rows.append((100 * group + copy, " ".join(own[:15] + held + own[15:]), "k"))
    got = remove_repeated_passages(spark, spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.text.strip(), r.n_removed_words) for r in got} == without_repeated_runs(rows, 50)


def test_a_common_phrase_brings_only_runs_that_can_repeat(spark, monkeypatch):
    # One with a small hash, so that it is often the smallest of a run.
    phrase = min((words(seed, 8) for seed in range(50)), key=lambda w: next(text_hashes([" ".join(w).encode()], 8))[1][0])
    texts = [" ".join(words(300 + i, 80) + phrase + words(400 + i, 80)) for i in range(40)]
    kept, stored = {}, passage_dedup.stored

    def remembered(spark, rows, name):
        kept[name] = stored(spark, rows, name)
        return kept[name]

    monkeypatch.setattr(passage_dedup, "stored", remembered)
    got = remove_repeated_passages(spark, spark.createDataFrame([(i, text, "k") for i, text in enumerate(texts)], SCHEMA))
    assert sorted(r.text for r in got.collect()) == sorted(texts)
    lines = [hashes.tolist() for _, hashes in text_hashes([text.encode() for text in texts], 8)]
    smallest = [sum(min(found[i:i + 43]) == found[80] for i in range(len(found) - 42)) for found in lines]
    later = [n for n in smallest if n][1:]  # the first place of the phrase is kept as the original
    assert kept["passage-stretches"].count() == sum(later) < 43 * len(later)


def test_passages_are_cut_once_when_the_cut_text_is_filtered(spark):
    passage, own = " ".join(words(7, 70)), " ".join(words(20, 60))
    rows = spark.createDataFrame([(1, passage, "a"), (2, f"{own} {passage}", "b"), (3, passage, "c")], SCHEMA)
    left = remove_repeated_passages(spark, rows).where("n_removed_words = 0 or text rlike '[a-z]'")
    assert {r.doc_id: r.text.strip() for r in left.collect()} == {1: passage, 2: own}
    assert left._jdf.queryExecution().optimizedPlan().toString().count("EvalPython") == 1


def test_keys_are_looked_up_without_a_python_process(spark):
    keys = spark.range(20000).select(F.xxhash64("id").alias("key"))
    bitmap = key_bitmap(keys.limit(5000), "key")
    found = flagged(keys, bitmap, "key", "held")
    rows = found.collect()
    assert [r.held for r in rows] == bitmap_holds(bitmap, pa.array([r.key for r in rows])).to_pylist()
    assert len(rows) == 20000 and 5000 <= sum(r.held for r in rows) < 5100
    assert "EvalPython" not in found._jdf.queryExecution().executedPlan().toString()


def test_the_table_of_keys_is_made_by_a_task(spark):
    keys = spark.range(100)
    plan = flagged(keys, key_bitmap(keys, "id"), "id", "held")._jdf.queryExecution().executedPlan().toString()
    assert "LocalTableScan" not in plan and "ExistingRDD" not in plan
