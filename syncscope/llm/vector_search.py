"""Nearest neighbours by stable random projections, a kd-tree and a chi-square stopping test.

Vectors are projected to PROJECTED dimensions by a fixed Gaussian matrix. The squared
length of a projected difference, divided by that of the original one, follows a chi-square
distribution. A kd-tree over the projections yields leaves by their projected distance from
a query, and their vectors are verified with the original distance. The search stops when a
vector as near as the current k-th would have been projected nearer than the next leaf with
probability CERTAINTY. Each true neighbour is therefore found with at least that probability.

Vectors are dealt into blocks of about BLOCK_ROWS and queries into groups of about
QUERY_ROWS. Each pair of a block and a group is one bounded task, and the best k of all blocks
are merged per query.

Odd input: vectors that are null, empty, zero, or hold null or non-finite values take no
part, nor do those of another length than most. Equal vectors share one index entry that
holds their k + 1 smallest ids, which is all that a result can need. Of rows that repeat an
id, the one with the smallest vector counts. Other columns are ignored.
"""

from __future__ import annotations

from math import exp, factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncscope.llm.shared import read_table, stored

PROJECTED = 8
CERTAINTY = 0.98
BLOCK_ROWS = 8192
QUERY_ROWS = 8192
LEAF_ROWS = 64


def chi_square_quantile(probability: float, freedom: int) -> float:
    """The value below which a chi-square variable lies with ``probability``; even ``freedom`` only."""
    low, high = 0.0, 1000.0
    for _ in range(80):
        middle = (low + high) / 2
        below = 1 - exp(-middle / 2) * sum((middle / 2) ** i / factorial(i) for i in range(freedom // 2))
        low, high = (middle, high) if below < probability else (low, middle)
    return high


def kd_leaves(points: np.ndarray) -> list[np.ndarray]:
    """Row numbers of each leaf: halves along the widest dimension until LEAF_ROWS are left."""
    leaves, open_parts = [], [np.arange(len(points))]
    while open_parts:
        rows = open_parts.pop()
        if len(rows) <= LEAF_ROWS:
            leaves.append(rows)
            continue
        own = points[rows]
        order = np.argpartition(own[:, np.argmax(np.ptp(own, axis=0))], len(rows) // 2)
        open_parts += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return leaves


class ProjectedIndex:
    """A kd-tree over the projections of a block of vectors."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        self.matrix = np.random.default_rng(7).standard_normal((vectors.shape[1], PROJECTED))
        projected = vectors @ self.matrix
        self.leaves = kd_leaves(projected)
        self.low = np.array([projected[rows].min(axis=0) for rows in self.leaves])
        self.high = np.array([projected[rows].max(axis=0) for rows in self.leaves])
        self.factor = chi_square_quantile(CERTAINTY, PROJECTED)

    def near(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows verified for ``query`` and their distances, at least k of them if there are."""
        at = query @ self.matrix
        outside = np.maximum(np.maximum(self.low - at, at - self.high), 0)
        bounds = (outside ** 2).sum(axis=1)
        order = np.argsort(bounds, kind="stable")
        rows, distances, done, step = np.zeros(0, np.int64), np.zeros(0), 0, 4
        while done < len(order):
            if len(distances) >= k:
                reach = self.factor * np.partition(distances, k - 1)[k - 1] ** 2
                if bounds[order[done]] > reach * (1 + 1e-9) + 1e-12:
                    break
            new = np.concatenate([self.leaves[i] for i in order[done:done + step]])
            rows = np.concatenate([rows, new])
            distances = np.concatenate([distances, np.sqrt(((self.vectors[new] - query) ** 2).sum(axis=1))])
            done, step = done + step, step * 2
        return rows, distances


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) of the vectors that take part, one for each id."""
    value = F.transform("embedding", lambda v: v.cast("double"))
    sound = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("vector", lambda v: v != 0)
    clean = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), value.alias("vector")).where(F.col("vec_id").isNotNull() & sound)
    return clean.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def nearest(spark: SparkSession, vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest others of every vector for which ``is_query`` holds."""
    clean = stored(spark, usable_vectors(vectors), "search-vectors")
    sizes = clean.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n"), F.sum(is_query.cast("long")).alias("q"))
    most = sizes.orderBy(F.desc("n"), "size").first()
    schema = "query_id long, vec_id long, score double"
    if most is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    clean = clean.where(F.size("vector") == most["size"])
    blocks, groups = -(-most["n"] // BLOCK_ROWS), max(1, -(-most["q"] // QUERY_ROWS))

    copies = Window.partitionBy("vector").orderBy("vec_id")
    entries = (clean.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
                    .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    entries = entries.select("vector", "ids", F.pmod(F.xxhash64("vector"), F.lit(blocks)).alias("block"),
                             F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("group"))
    queries = clean.where(is_query).select(F.col("vec_id").alias("query_id"), "vector", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).alias("group"),
                                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))

    def search(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(block) and len(asked):
            index, ids = ProjectedIndex(np.stack(block["vector"])), block["ids"].tolist()
            for query_id, vector in zip(asked["query_id"], asked["vector"]):
                rows, distances = index.near(np.asarray(vector), k + 1)  # one entry may hold the query alone
                best = distances <= np.partition(distances, min(k, len(distances) - 1))[min(k, len(distances) - 1)]
                found = [(d, i) for row, d in zip(rows[best], distances[best]) for i in ids[row] if i != query_id]
                out += [(query_id, i, d) for d, i in sorted(found)[:k]]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    found = entries.groupBy("block", "group").cogroup(queries.groupBy("block", "group")).applyInPandas(search, schema)
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one."""
    return nearest(spark, read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
