"""Pack token streams into training sequences with little padding, in document order.

The documents of a partition form one stream of ids, each document closed by END_ID. A
dynamic program chooses where sequences end. Allowed cuts are document ends, sentence ends
and, inside long sentences, every GRID tokens. A sequence costs its padding, and a cut
costs CUT_SENTENCE or CUT_INSIDE unless a document ends there. The cheapest predecessor of a
cut is the minimum of a window of sequence length, which a monotone queue yields in constant
time. The stream is worked off in blocks of BLOCK tokens, so memory stays bounded; only
a single document must fit.

What is left at the end of a partition goes into sequences whose lengths are powers of two.
These need no padding.

Odd input: a null or empty text is a document of END_ID alone. Repeated ids are documents of
their own. Other columns are ignored.
"""

from __future__ import annotations

import os
from collections import deque

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncscope.llm.byte_bpe import PATTERN, RANK_FILE, TokenMemo, read_ranks
from syncscope.llm.shared import read_table

END_ID = 0
GRID = 32
BLOCK = 1 << 20
CUT_SENTENCE = 2
CUT_INSIDE = 12
PIECE = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def cut_points(ids: np.ndarray, doc_ends: np.ndarray, closes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Allowed cuts of a stream and what each costs. closes: whether an id ends a sentence."""
    cost = np.full(len(ids) + 1, -1, np.int64)
    sentence = np.flatnonzero(closes[ids]) + 1
    firm = np.unique(np.concatenate([[0], sentence, doc_ends]))
    gaps = np.diff(firm)
    long = np.flatnonzero(gaps > GRID)
    counts = (gaps[long] - 1) // GRID
    step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + 1
    cost[np.repeat(firm[long], counts) + step * GRID] = CUT_INSIDE
    cost[sentence] = CUT_SENTENCE
    cost[doc_ends] = cost[0] = 0
    points = np.flatnonzero(cost >= 0)
    return points, cost[points]


def best_cuts(points: list[int], costs: list[int], width: int) -> list[int]:
    """Ends of the cheapest sequences of at most ``width`` tokens from the first to the last point."""
    reach = [points[0]] + [0] * (len(points) - 1)  # least cost up to a point, plus the point itself
    back, queue = [0] * len(points), deque([0])
    for j in range(1, len(points)):
        at = points[j]
        while points[queue[0]] < at - width:
            queue.popleft()
        i = back[j] = queue[0]
        value = reach[j] = reach[i] + width + costs[j]
        while queue and reach[queue[-1]] >= value:
            queue.pop()
        queue.append(j)
    ends, j = [], len(points) - 1
    while j:
        ends.append(points[j])
        j = back[j]
    return ends[::-1]


def powers_of_two(length: int) -> list[int]:
    """The powers of two that add up to ``length``, largest first."""
    return [1 << bit for bit in range(length.bit_length() - 1, -1, -1) if length >> bit & 1]


class _Stream:
    """Documents of a partition that aren't packed yet."""

    def __init__(self, width: int, closes: np.ndarray) -> None:
        self.width, self.closes = width, closes
        self.sequence = TaskContext.get().partitionId() << 33
        self.parts: list[np.ndarray] = []
        self.docs: list[tuple[int | None, int, int]] = []  # id, all its tokens, tokens already packed
        self.held = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.parts.append(ids)
        self.docs.append((doc_id, len(ids), 0))
        self.held += len(ids)

    def pack(self, last: bool) -> pa.RecordBatch:
        """Pieces of all sequences but the last one, which waits for more documents; at the end, of all."""
        ids = np.concatenate(self.parts)
        sizes = np.array([total - packed for _, total, packed in self.docs])
        doc_ends = np.cumsum(sizes)
        points, costs = cut_points(ids, doc_ends, self.closes)
        ends = best_cuts(points.tolist(), costs.tolist(), self.width)
        tail = ends[-2] if len(ends) > 1 else 0
        ends = ends[:-1] + (list(tail + np.cumsum(powers_of_two(len(ids) - tail))) if last else [])
        done = int(ends[-1]) if ends else 0

        bounds = np.unique(np.concatenate([[0], ends, doc_ends[doc_ends < done]])).astype(np.int64)
        starts, lengths = bounds[:-1], np.diff(bounds)
        doc = np.searchsorted(doc_ends, starts, side="right")
        sequence = np.searchsorted(np.array(ends, np.int64), starts, side="right")
        opened = np.concatenate([[0], ends]).astype(np.int64)[sequence]
        packed = np.array([packed for _, _, packed in self.docs])[doc]
        data = pa.py_buffer(ids[:done].astype("<u4").tobytes())
        columns = [
            pa.array([self.docs[i][0] for i in doc], pa.int64()), pa.array(starts - (doc_ends - sizes)[doc] + packed),
            pa.array(lengths), pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer((bounds * 4).astype(np.int32)), data]),
            pa.array([self.docs[i][1] for i in doc], pa.int64()), pa.array(sequence + self.sequence), pa.array(starts - opened)]
        self.sequence += len(ends)
        first = int(np.searchsorted(doc_ends, done, side="right"))
        self.docs = self.docs[first:]
        if self.docs:
            doc_id, total, _ = self.docs[0]
            self.docs[0] = (doc_id, total, total - int(doc_ends[first] - done))
        self.parts, self.held = [ids[done:]], len(ids) - done
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def pack_documents(spark: SparkSession, documents: DataFrame, rank_path: str, width: int = 1024) -> DataFrame:
    """One row per piece of a document: which ids, and where they lie in which sequence."""
    shared = spark.sparkContext.broadcast(read_ranks(rank_path))

    def run(batches):
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={})
        closes = np.zeros(encoding.n_vocab, bool)
        for token, rank in shared.value.items():
            closes[rank] = token.endswith((b".", b"!", b"?", b"\n"))
        spaced = np.array([token.startswith(b" ") for token in map(encoding.decode_single_token_bytes, range(encoding.n_vocab))])

        def encode(strings: list[str]) -> list[bytes]:
            """Words after a space in one call: each begins at a token that starts with its space."""
            joined = [string for string in strings if string[:1] == " " and string.count(" ") == 1 and not string[1:2].isspace()]
            ids = np.array(encoding.encode_ordinary("".join(joined)), np.uint32)
            starts = np.append(np.flatnonzero(spaced[ids]), len(ids)) * 4
            raw, found = ids.tobytes(), {}
            for string, start, end in zip(joined, starts[:-1].tolist(), starts[1:].tolist()):
                found[string] = raw[start:end]
            return [found[s] if s in found else np.array(encoding.encode_ordinary(s), np.uint32).tobytes() for s in strings]

        memo = TokenMemo(encode)
        end, stream = np.array([END_ID], np.uint32).tobytes(), _Stream(width, closes)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), memo.ids(part.column("text").to_pylist())):
                    stream.add(doc_id, np.frombuffer(ids + end, np.uint32))
                    if stream.held >= BLOCK:
                        yield stream.pack(last=False)
        if stream.held:
            yield stream.pack(last=True)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, PIECE)


def packed_pieces_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens; ids as a checksum."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    pieces = pack_documents(spark, read_table(spark, tables_dir, "documents"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
