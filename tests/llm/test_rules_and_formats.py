"""Quality rules, chat examples, secrets, toxicity, archives and vector search on small, odd inputs."""

import gzip
import io
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from syncscope.llm.chat_format import example_digests, read_turns, training_examples
from syncscope.llm.legacy_archives import arc_records, converted, read_warc, with_referred_pages, write_warc, RECORD
from syncscope.llm.quality_rules import apply_quality_rules, text_counts
from syncscope.llm.secret_scan import find_secrets, redact_secrets, trigram_query
from syncscope.llm.toxicity import fit_severity, score_severity
from syncscope.llm.vector_search import nearest


def test_quality_rules_drop_outliers_of_their_group(spark):
    draw = random.Random(1)
    clean = [" ".join(f"w{draw.randint(0, 9999)}" for _ in range(80)) for _ in range(60)]
    rows = [(i, t, "en", "a") for i, t in enumerate(clean)]
    rows += [(100, clean[0].replace(" ", "### "), "en", "a"), (101, "a b c " * 30, "en", "a"), (102, None, None, None), (103, "few", "en", "b")]
    got = {r.doc_id: r for r in apply_quality_rules(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"),
                                                    min_rows=20).collect()}
    assert all(got[i].kept for i in range(60)) and not any(got[i].kept for i in (100, 101, 102, 103))
    assert not got[100].base_failed and got[100].n_symbols == 237
    assert (got[101].n_words, got[101].n_repeat_words, got[101].base_failed) == (90, 90, True)


def test_quality_limits_follow_the_data_but_not_the_junk_of_a_source(spark):
    draw = random.Random(2)

    def text(repeats: int) -> str:
        w = [f"w{draw.randint(0, 99999)}" for _ in range(100)]
        return " ".join(w + w[:3] * repeats)

    # Made-up junk: a third of source b has symbols in it.
    rows = [(i, text(0), "en", "abcd"[i % 4]) for i in range(400)]
    junk = {i for i, _, _, source in rows if source == "b" and i % 3 == 0}
    rows = [(i, t.replace(" ", "# ") if i in junk else t, lang, source) for i, t, lang, source in rows]
    schema = "doc_id long, text string, lang string, source string"
    got = apply_quality_rules(spark, spark.createDataFrame([*rows, (999, text(1), "en", "a")], schema), min_rows=20).collect()
    assert {r.doc_id for r in got if not r.kept} == junk | {999}
    usual = [(i, text(i % 2), "en", "a") for i in range(100)]  # here phrases often repeat
    assert all(r.kept for r in apply_quality_rules(spark, spark.createDataFrame(usual, schema), min_rows=20).collect())


def test_a_source_that_normally_holds_symbols_is_kept_while_such_junk_in_prose_goes(spark):
    draw = random.Random(3)
    prose = [" ".join(f"w{draw.randint(0, 99999)}" for _ in range(80)) for _ in range(640)]
    code = [" ".join(f"v{draw.randint(0, 99999)}" + "&" * (draw.random() < 0.5) for _ in range(80)) for _ in range(60)]
    rows = [(i, text, "en", "abcd"[i % 4]) for i, text in enumerate(prose)] + [(1000 + i, text, "en", "code") for i, text in enumerate(code)]
    rows += [(2000 + i, text, "en", "a") for i, text in enumerate(code[:15])]  # the same texts are junk among prose
    got = apply_quality_rules(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), min_rows=40)
    assert {r.doc_id for r in got.where("not kept").collect()} == set(range(2000, 2015))


def counted(text):
    """The counts of a text, word by word."""
    words = re.findall(r"[^\t-\r ]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\t-\r ]", line)]
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))


def test_quality_counts_match_brute_force(spark):
    draw = random.Random(5)
    texts = ["".join(draw.choice(["a", "b", "é", "# ", " ", "\n", "\t", "\u00a0", "|", "a b c\n"]) for _ in range(draw.randint(0, 90))) for _ in range(150)]
    rows = list(enumerate([*texts, None, "", " \n ", "one", "x x x x x"]))
    got = text_counts(spark.createDataFrame([(i, t, None, None) for i, t in rows], "doc_id long, text string, lang string, source string"))
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got.collect()} \
        == {i: counted(t) for i, t in rows}
    assert apply_quality_rules(spark, spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0


def test_chat_examples_learn_every_reply_once_and_read_back(spark):
    # Made up: texts that imitate the markers and the escapes.
    turns = [("system", "be <kind>"), ("user", "hi </turn>\\s"), ("assistant", "\\l<says>yes"), ("user", None), ("assistant", "ok"), ("user", "bye")]
    rows = [(1, i, role, text) for i, (role, text) in enumerate(turns)] + [(2, 0, "user", "alone")]
    examples = training_examples(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    own = examples.where("conv_id = 1").withColumn("turns", read_turns(F.col("text"))).orderBy("example").collect()
    assert [len(e.turns) for e in own] == [3, 5, 6] and [e.loss_start is None for e in own] == [False, False, True]
    assert [tuple(t) for t in own[-1].turns] == [(role, text or "") for role, text in turns]
    digest = {r.conv_id: r for r in example_digests(examples).collect()}
    assert digest[1].loss_chars == len("\\l<says>yesok") and digest[2].loss_chars == 0 and digest[2].n_turns == 1


def test_secrets_are_found_by_position_and_masked(spark):
    # Made-up credentials.
    texts = ["é😀 PassWord='x1234567' end", "password: token = abcdefgh", "AKIA" + "A" * 16, "a" * 24 + "g" + "0" * 23, "no secret here", "", None]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in find_secrets(spark, frame).collect()}
    assert found == {0: [("assign", 3, 21)], 1: [], 2: [("access", 0, 20)], 3: [("hex", 0, 24)], 4: [], 5: [], 6: []}
    masked = {r.doc_id: r.text for r in redact_secrets(spark, frame).collect()}
    assert masked[0] == "é😀 [assign]' end" and masked[4] == texts[4] and masked[6] is None


def test_private_keys_are_masked_whole(spark):
    # Made-up keys: base64 letters without meaning.
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    body = "\n".join(["MIIEab+/" * 8] * 400 + ["Zz09aQ=="])
    sealed = f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n\n{body}"
    texts = [f"see {begin}\n{body}\n{end} then", f"see {begin}\n{sealed}\n{end} then", f"see {begin}\n{body}\nthen more", f"see {begin}\n{sealed}",
             (f"see {begin}\n{body}\n{end} then").replace("\n", "\\n"), f"see {begin}\n{body}\n\n{begin}\n{body}\n{end} then",
             f"see {begin} in a text " + "of many - words " * 20000]
    masked = redact_secrets(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    key = "see [private_key]"
    assert {r.doc_id: r.text for r in masked} == {
        0: f"{key} then", 1: f"{key} then", 2: f"{key}\nthen more", 3: key, 4: f"{key} then", 5: f"{key}\n\n[private_key] then",
        6: texts[6].replace(begin, "[private_key]")}


def test_trigram_queries():
    assert trigram_query("ab?cde") == [{"acd", "cde"}, {"abc", "bcd", "cde"}]
    assert trigram_query("[0-9]{9}") is None and trigram_query("key[0-9]+|x") is None
    for text in ("abcde", "acde"):
        assert any(all(g in text for g in grams) for grams in trigram_query("ab?cde")) and re.search("ab?cde", text)


def test_severity_separates_held_out_documents(spark):
    # Made up: "grr..." words stand for insults.
    draw = random.Random(3)
    rows = []
    for i in range(600):
        words = [f"{draw.choice('bcdfg')}a{draw.randint(0, 300)}" for _ in range(40)]
        toxic = i % 5 == 0
        if toxic:
            for _ in range(draw.randint(2, 8)):
                words[draw.randrange(40)] = "grrr" + draw.choice(["a", "o", "um"])
        rows.append((i, " ".join(words), int(toxic)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, y int")
    docs = frame.drop("y").unionByName(spark.createDataFrame([(-1, None), (None, "")], "doc_id long, text string"))
    model = fit_severity(spark, docs, frame.where("doc_id < 400").select("doc_id", F.col("y").alias("toxic")))
    got = {r.doc_id: r for r in score_severity(spark, docs, model).collect()}
    assert np.mean([got[i].toxic == bool(y) for i, _, y in rows[400:]]) > 0.95
    assert not got[-1].toxic and not got[None].toxic and list(model.thresholds) == sorted(model.thresholds)
    assert fit_severity(spark, docs, frame.select("doc_id", F.lit(0).alias("toxic"))) is None


@pytest.mark.parametrize("version, fields, values", [
    (1, "URL IP-address Archive-date Content-type Archive-length", "http://a.example/ 0.0.0.0 20200102030405 text/html"),
    (2, "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
     "http://a.example/ 0.0.0.0 20200102030405 text/html 200 - - 0 a.arc")])
def test_legacy_records_become_archive_records(spark, tmp_path, version, fields, values):
    block = f"{version} 0 test\n{fields}\n".encode()
    data = b"filedesc://a.arc 0.0.0.0 20200101000000 text/plain %d\n" % len(block) + block + b"\n"
    payloads = [b"same \r\n\r\nWARC/1.1\r\n", b"same \r\n\r\nWARC/1.1\r\n", b"", b"other"]
    for page, payload in zip((7, 3, 5, 6), payloads):
        body = b"HTTP/1.1 200 OK\r\nX-Page-Id: %d\r\nContent-Length: %d\r\n\r\n" % (page, len(payload)) + payload
        data += f"{values} {len(body)}\n".encode() + body + b"\n"
    rows = [converted(*record) for record in arc_records(io.BytesIO(data), "a.arc")]
    assert rows[0][2] == "2020-01-02T03:04:05Z"
    write_warc(spark.createDataFrame(rows, RECORD), str(tmp_path / "warc"))
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in with_referred_pages(read_warc(spark, str(tmp_path / "warc"))).collect()}
    assert got == {3: (19, "response", None), 7: (19, "revisit", 3), 5: (0, "response", None), 6: (5, "response", None)}
    with pytest.raises(ValueError, match="cut.arc"):
        list(arc_records(io.BytesIO(data[:-4]), "cut.arc"))
    assert all(gzip.open(f).read(8) == b"WARC/1.1" for f in (tmp_path / "warc").glob("*.gz"))


def test_nearest_vectors_against_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = draw.standard_normal((1500, 16)).round(2)
    vectors[200:500] = vectors[200]  # a third of equal vectors would crowd out others
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [1.0]), (None, [1.0] * 16), (3, rows[3][1])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest(spark, frame, F.col("vec_id") % 100 == 0, k=10).toPandas()
    hits = total = 0
    for query in range(0, 1500, 100):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(1500), distance)) if i != query][:10]
        own = got[got.query_id == query].sort_values("rank")
        hits, total = hits + len(set(best) & set(own.vec_id)), total + 10
        assert own["rank"].tolist() == list(range(1, 11)) and np.allclose(own.score, distance[own.vec_id])
    assert hits / total >= 0.95 and got[got.query_id == 300].vec_id.tolist() == list(range(200, 210))
