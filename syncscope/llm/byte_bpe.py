"""Byte-level BPE: texts to token ids and back, exact for a given table of merge ranks.

A text is split into pre-tokens by PATTERN and each is merged on its own: the adjacent pair
with the lowest rank first, the leftmost of equals. Pending pairs wait in buckets, one per
rank, which hold positions of a linked list of parts. A bitmap of two levels marks the
buckets in use, and its lowest set bit is the next rank. Entries that a merge made stale
stay behind and are skipped. All new pre-tokens of a batch share one list and queue, so a
bucket is merged at once, and a very long pre-token costs no more per byte than short ones.

Odd input: null and empty texts have no ids. Ids are returned as little-endian unsigned
32-bit integers in one binary value.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncscope.llm.shared import read_table

# How the published vocabulary splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
MEMO = 300_000
MEMO_CHARS = 48
SPLIT_CHARS = 8_000_000  # longer batches are split twice instead of being held as words


def read_ranks(path: str) -> dict[bytes, int]:
    """Merge ranks from lines of a base64 token and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class RankQueue:
    """Positions in one bucket per merge rank; a bitmap of two levels finds the lowest rank in use."""

    def __init__(self) -> None:
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.blocks: dict[int, int] = {}  # 256 ranks to a block, one bit each
        self.top = 0  # one bit for each block in use

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(np.concatenate([[True], ranks[1:] != ranks[:-1]])) if len(ranks) else ranks
        ends = [*starts[1:].tolist(), len(ranks)]
        for rank, start, end in zip(ranks[starts].tolist(), starts.tolist(), ends):
            bucket = self.buckets.get(rank)
            if bucket is None:
                bucket = self.buckets[rank] = []
                block = rank >> 8
                self.blocks[block] = self.blocks.get(block, 0) | 1 << (rank & 255)
                self.top |= 1 << block
            bucket.append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        block = (self.top & -self.top).bit_length() - 1
        bits = self.blocks[block]
        low = bits & -bits
        self.blocks[block] = bits ^ low
        if bits == low:
            self.top ^= 1 << block
        rank = block << 8 | low.bit_length() - 1
        bucket = self.buckets.pop(rank)
        return rank, bucket[0] if len(bucket) == 1 else np.concatenate(bucket)


class Merger:
    """Merges many pre-tokens at once: their bytes are one linked list with a gap after each."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks, self.none = ranks, max(ranks.values()) + 1
        pairs = sorted(((ranks[token[:i]] * self.none + ranks[token[i:]], rank) for token, rank in ranks.items()
                        for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks))
        self.pairs, self.merged = np.array(pairs + [(1 << 62, self.none)], np.int64).T
        self.of_byte = np.array([ranks[bytes([i])] for i in range(256)], np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of adjacent tokens; ``none`` where they don't merge."""
        pair = left * self.none + right
        at = np.searchsorted(self.pairs, pair)
        return np.where((self.pairs[at] == pair) & (right < self.none), self.merged[at], self.none)

    def merge(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Token ids of each pre-token."""
        if not pieces:
            return []
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        firsts, size = np.cumsum(sizes) - sizes, int(sizes.sum())
        token = np.append(self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)], self.none)  # the last stands for a gap
        after, before = np.arange(1, size + 2), np.arange(-1, size)
        after[firsts[1:] - 1] = after[size] = size
        before[firsts] = before[size] = size
        alive = np.ones(size, bool)
        pending = self.rank(token, token[after])  # rank of each part with the next one
        pending[size] = self.none
        queue, early = RankQueue(), []
        found = np.flatnonzero(pending < self.none)
        queue.push(pending[found], found)
        while queue.top:
            rank, at = queue.pop()
            at = np.unique(at[pending[at] == rank])  # the others are stale
            if not len(at):
                continue
            chained = np.concatenate([[False], after[at[:-1]] == at[1:]])
            if chained.any():  # overlapping pairs, as in "aaa": from the left, every other one
                index = np.arange(len(at))
                at = at[(index - np.maximum.accumulate(np.where(chained, 0, index))) % 2 == 0]
            gone = after[at]
            end = after[gone]
            token[at], pending[gone], alive[gone] = rank, self.none, False
            after[at], before[end] = end, at
            left = before[at]
            places = np.concatenate([at, left])
            new = self.rank(token[places], token[np.concatenate([end, at])])
            new[places == size] = self.none
            pending[places] = new
            useful = new < self.none
            places, new = places[useful], new[useful]
            early.append(places[new < rank])
            queue.push(new, places)
        ends = np.cumsum(np.add.reduceat(alive, firsts, dtype=np.int64))
        out = np.split(token[:size][alive], ends[:-1])
        # A merge that makes a pair of lower rank possible must come before its equals further right.
        for i in set(np.searchsorted(firsts, np.concatenate(early), side="right").tolist()) if early else ():
            out[i - 1] = self.merge_in_turn(pieces[i - 1])
        return out

    def merge_in_turn(self, piece: bytes) -> np.ndarray:
        """Token ids of one pre-token, by one merge at a time."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, self.none), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == self.none:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return np.array([self.ranks[part] for part in parts], np.int64)


class TokenMemo:
    """Encodes texts word by word and remembers the words; ``encode`` turns strings into ids.

    A space before a character that isn't blank always starts a new pre-token, so texts may
    be cut there, and words encoded apart from each other, each with the space before it.
    """

    def __init__(self, encode) -> None:
        self.known: dict[str, bytes] = {}
        self.encode = encode  # list of str -> list of bytes, four to an id

    def ids(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text."""
        known = self.known
        if len(known) > MEMO:
            known.clear()
        missing, firsts, spaced, split = set(), [], [], []
        keep = sum(len(text or "") for text in texts) <= SPLIT_CHARS
        for text in texts:
            first, *rest = (text or "").split(" ")
            new = set(rest).difference(known)
            blank = any(not word or word[0].isspace() for word in new)
            if blank:
                first, *rest = re.split(r" (?=\S)", text)
                new = set(rest).difference(known)
            missing |= new
            firsts.append(first)
            spaced.append(blank)
            split.append(rest if keep else None)
        words = list(missing)
        found = self.encode([" " + word for word in words] + firsts)
        known.update(zip(words, found))
        out = []
        for text, blank, first, words_after in zip(texts, spaced, found[len(words):], split):
            if words_after is None:
                words_after = re.split(r" (?=\S)", text)[1:] if blank else (text or "").split(" ")[1:]
            out.append(first + b"".join(map(known.__getitem__, words_after)))
        for word in words:
            if len(word) > MEMO_CHARS:
                del known[word]
        return out


def piece_encoder(ranks: dict[bytes, int]):
    """Strings to ids: split by PATTERN, then merge all new pre-tokens together."""
    split, merger = regex.compile(PATTERN).findall, Merger(ranks)

    def encode(strings: list[str]) -> list[bytes]:
        pieces = [split(string) for string in strings]
        known = {piece: None for own in pieces for piece in own}
        rest = []
        for piece in known:
            raw = piece.encode()
            if raw in ranks:
                known[piece] = ranks[raw].to_bytes(4, "little")
            else:
                rest.append((piece, raw))
        for (piece, _), ids in zip(rest, merger.merge([raw for _, raw in rest])):
            known[piece] = ids.astype("<u4").tobytes()
        return [known[own[0]] if len(own) == 1 else b"".join([known[piece] for piece in own]) for own in pieces]

    return encode


def encode_documents(spark: SparkSession, documents: DataFrame, rank_path: str, decode: bool = False) -> DataFrame:
    """(doc_id, ids) of every row of ``documents`` (doc_id, text); with ``decode`` also the bytes the ids stand for."""
    shared = spark.sparkContext.broadcast(read_ranks(rank_path))

    def run(batches):
        ranks = shared.value
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token

        memo = TokenMemo(piece_encoder(ranks))
        for batch in batches:
            ids = memo.ids(batch.column("text").to_pylist())
            columns = [batch.column("doc_id"), pa.array(ids, pa.binary())]
            if decode:
                texts = [b"".join(map(tokens.__getitem__, np.frombuffer(i, "<u4").tolist())) for i in ids]
                columns.append(pa.array(texts, pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"][:len(columns)])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
                    .mapInArrow(run, "doc_id long, ids binary" + ", decoded binary" * decode)


def token_digests_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: number of tokens, and digests of its ids and of the text decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    encoded = encode_documents(spark, read_table(spark, tables_dir, "documents"), path, decode=True)
    return encoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
