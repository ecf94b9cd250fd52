"""The whole corpus pipeline on a small corpus with repeated ids and made-up secrets."""

import random

import corpus_pipeline
from corpus_pipeline import STAGES


def test_every_stage_acts_on_what_the_one_before_kept(spark, tmp_path):
    draw = random.Random(1)

    def text(n):
        return " ".join("".join(draw.choice("abcdefghij") for _ in range(6)) for _ in range(n))

    plain = [(i, text(90)) for i in range(60)]
    # Made up: words that only toxic documents hold, and a password that doesn't exist.
    toxic = [(100 + i, text(40) + " vilegrunt nastymuck " * 6) for i in range(30)]
    passage = text(70)
    near = plain[3][1].split()
    near[45] = "changed"  # so that no 50 words in a row are the same
    rows = plain + toxic + [(200, text(30) + " " + passage), (201, text(60) + " " + passage + " " + text(60)), (3, " ".join(near)),
                            (7, text(80)), (202, text(60) + " password = hunter2hunter2"), (203, None), (204, "")]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    documents = spark.createDataFrame([(i, t, "en", "a", len(t or "")) for i, t in rows], schema)
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1, 0) for i, _ in plain] + [(i, 0, 1) for i, _ in toxic]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    kept, docs = {}, documents
    for name, stage in STAGES:
        docs = stage(spark, docs, str(tmp_path)).cache()
        kept[name] = docs.collect()
        if name != "packing":
            assert docs.columns == documents.columns
            assert all(r.n_chars == (None if r.text is None else len(r.text)) or r.text is None for r in kept[name])
    ids = {name: sorted(r.doc_id for r in rows) for name, rows in kept.items()}
    good = sorted(i for i, _ in rows if not 100 <= i < 130)
    assert ids["toxicity"] == good == ids["line dedup"]
    assert passage not in next(r.text for r in kept["line dedup"] if r.doc_id == 201)
    left = list(good)
    left.remove(3)  # of the two documents 3, which are near duplicates; both documents 7 stay
    assert ids["near duplicates"] == left == ids["secrets"]
    assert not any("hunter2" in (r.text or "") for r in kept["secrets"])
    assert set(ids["packing"]) == set(left)
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(left)
