"""Byte-level BPE against tiktoken, and packing as an exact round trip."""

import os
import random

import numpy as np
import pytest
import tiktoken

from syncscope.llm.byte_bpe import PATTERN, RANK_FILE, Merger, TokenMemo, encode_documents, piece_encoder, read_ranks
from syncscope.llm.packing import END_ID, best_cuts, pack_documents

# Made-up fragments that mix scripts, blanks and markers.
PARTS = ["a", "the", "'s", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "é", "中", "9", "²", ".", "!!", "<|endoftext|>",
         "\r\n", "x" * 50, "ing", "_", "😀", "aaaa", "abab"]


@pytest.fixture(scope="module")
def rank_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


@pytest.fixture(scope="module")
def encoding(rank_path):
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=read_ranks(rank_path), special_tokens={})


def random_texts(n):
    draw = random.Random(5)
    return ["".join(draw.choice(PARTS) for _ in range(draw.randint(0, 14))) for _ in range(n)]


def test_ids_equal_those_of_tiktoken(rank_path, encoding):
    texts = random_texts(4000)
    got = TokenMemo(piece_encoder(read_ranks(rank_path))).ids(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [encoding.encode_ordinary(t) for t in texts]


def test_a_very_long_pre_token(rank_path, encoding):
    piece = "ab" * 20_000 + "c"
    assert Merger(read_ranks(rank_path)).merge([piece.encode()])[0].tolist() == encoding.encode_ordinary(piece)


def test_documents_decode_to_their_text(spark, rank_path):
    rows = [*enumerate(random_texts(50)), (50, None), (None, "no id"), (50, "again")]
    got = encode_documents(spark, spark.createDataFrame(rows, "doc_id long, text string"), rank_path, decode=True).collect()
    assert sorted((str(r.doc_id), bytes(r.decoded)) for r in got) == sorted((str(i), (t or "").encode()) for i, t in rows)


def test_packed_pieces_hold_every_id_once(spark, rank_path, encoding):
    draw = random.Random(2)
    rows = [(i, " ".join(draw.choice(["sun. ", "rain", "and", "wind!"]) for _ in range(draw.choice([0, 3, 80, 900])))) for i in range(60)]
    rows += [(60, None), (61, "word " * 5000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    got = pack_documents(spark, frame, rank_path, width=256).toPandas()
    for doc_id, text in rows:
        own = got[got.doc_id == doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(map(bytes, own.ids)), "<u4").tolist()
        assert ids == encoding.encode_ordinary(text or "") + [END_ID] and (own.doc_tokens == len(ids)).all()
        assert own.start.tolist() == (own.length.cumsum() - own.length).tolist()
    padding = 0
    for _, own in got.sort_values("offset").groupby("sequence_id"):
        n = int(own.length.sum())
        assert own.offset.tolist() == (own.length.cumsum() - own.length).tolist() and n <= 256
        padding += 256 - n if n & (n - 1) else 0
    assert padding < 0.05 * got.length.sum()
    assert pack_documents(spark, frame.where("false"), rank_path).count() == 0


def test_cuts_are_the_cheapest():
    draw = random.Random(4)
    for _ in range(200):
        points = [0, *sorted(draw.sample(range(1, 40), 12))]
        costs, width = [draw.randint(0, 4) for _ in points], 12
        least = [0.0] + [float("inf")] * 12
        for j in range(1, 13):
            least[j] = min((least[i] + width - (points[j] - points[i]) + costs[j] for i in range(j)
                            if points[j] - points[i] <= width), default=float("inf"))
        if least[-1] < float("inf") and max(b - a for a, b in zip(points, points[1:])) <= width:
            ends = best_cuts(points, costs, width)
            paid = sum(width - (b - a) + costs[points.index(b)] for a, b in zip([0, *ends], ends))
            assert paid == least[-1]
