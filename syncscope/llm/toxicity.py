"""Severity of toxic text by cumulative-link ordinal regression on sparse text features.

Features are words and word beginnings of three to seven letters, which catch inflected
and compound forms. A text's score is the weighted sum of log(1 + count) over its features. All
grades share these weights; ordered thresholds turn the score into the probability of each
grade, and the expected grade is the severity.

The model is fitted on at most ``sample_rows`` labelled documents, drawn by a hash of their
ids. Only features whose presence depends on the label (chi-square above LEAST_CHI_SQUARE)
and at most MOST_FEATURES of them are used, so the fitted model is small. Labels that only say
toxic or not are graded first: toxic documents that a fit on these labels scores above their
median are severe (2), the others mild (1).

Every document is then scored over its whole text. Odd input: null, empty and wordless texts
have the score 0. Labels that are null, or whose document is missing, are ignored. Repeated rows
are scored each. Without both toxic and clean labels, no document is toxic. Columns of the
documents stay; severity and toxic replace columns of these names.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncscope.llm.shared import read_table, stored

LEAST_CHI_SQUARE = 30.0
MOST_FEATURES = 4096
WORD_MEMO = 150_000
LETTERS = re.compile(r"[^\W\d_]+")


class SeverityModel(NamedTuple):
    features: dict[str, int]
    weights: np.ndarray
    thresholds: np.ndarray

    def expected(self, scores: np.ndarray) -> np.ndarray:
        """Expected grade: the sum over thresholds of the probability to lie above."""
        return (1 / (1 + np.exp(self.thresholds[:, None] - scores))).sum(axis=0)


def word_features(token: str) -> list[str]:
    """Features of a token between blanks: its words and their beginnings."""
    return [part for word in LETTERS.findall(token.lower())
            for part in (word, *(f"{word[:n]}-" for n in range(3, 8) if len(word) > n))]


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, grades: np.ndarray, width: int,
                steps: int = 600, decay: float = 2e-5) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds by Adam on the cumulative logit likelihood."""
    cuts = int(grades.max())
    state = np.concatenate([np.zeros(width), [1.0], np.zeros(cuts - 1)])  # weights, first threshold, logs of the gaps
    mean, square = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, steps + 1):
        weights, gaps = state[:width], np.exp(state[width + 1:])
        thresholds = state[width] + np.concatenate([[0.0], np.cumsum(gaps)])
        score = np.bincount(rows, weights[columns] * values, len(grades))
        below = 1 / (1 + np.exp(np.clip(score - thresholds[:, None], -40, 40)))
        bounds = np.vstack([np.zeros(len(grades)), below, np.ones(len(grades))])
        index = np.arange(len(grades))
        high, low = bounds[grades + 1, index], bounds[grades, index]
        by_score = (high + low - 1) / len(grades)
        slope = bounds * (1 - bounds) / np.maximum(high - low, 1e-12) / len(grades)
        by_cut = np.array([slope[k + 1][grades == k].sum() - slope[k + 1][grades == k + 1].sum() for k in range(cuts)])
        rise = np.concatenate([np.bincount(columns, by_score[rows] * values, width) - decay * weights, [by_cut.sum()],
                               [by_cut[k + 1:].sum() * gaps[k] for k in range(cuts - 1)]])
        mean, square = 0.9 * mean + 0.1 * rise, 0.99 * square + 0.01 * rise ** 2
        state = state + 0.1 * (1 - step / steps) * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
    return state[:width], state[width] + np.concatenate([[0.0], np.cumsum(np.exp(state[width + 1:]))])


def _feature_counts(sample: DataFrame) -> DataFrame:
    """(row, toxic, feature, n) of a small table (row, toxic, text)."""

    def count(batches):
        for batch in batches:
            for row, toxic, text in zip(*(column.to_pylist() for column in batch.columns)):
                found = Counter(part for token in (text or "").split() for part in word_features(token))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row] * len(found), pa.int64()), pa.array([toxic] * len(found), pa.int32()),
                     pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())],
                    ["row", "toxic", "feature", "n"])

    return sample.select("row", "toxic", "text").mapInArrow(count, "row long, toxic int, feature string, n long")


def fit_severity(spark: SparkSession, documents: DataFrame, labels: DataFrame, sample_rows: int = 6000) -> SeverityModel | None:
    """A model from documents (doc_id, text) and labels (doc_id, toxic 0 or 1); None without both kinds."""
    drawn = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
                   .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    texts = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").dropDuplicates(["doc_id"])
    counts = stored(spark, _feature_counts(texts.select(F.col("doc_id").alias("row"), "toxic", "text")), "toxicity-features")
    sizes = {toxic: n for toxic, n in counts.groupBy("toxic").agg(F.count_distinct("row")).collect()}
    if len(sizes) < 2:
        return None
    bad, good = F.lit(float(sizes[1])), F.lit(float(sizes[0]))
    a, b = F.sum("toxic").cast("double"), F.sum(1 - F.col("toxic")).cast("double")
    held = counts.groupBy("feature").agg(a.alias("a"), b.alias("b"))
    n = bad + good
    chi = (n * F.pow(F.col("a") * (good - F.col("b")) - F.col("b") * (bad - F.col("a")), 2)
           / (bad * good * (F.col("a") + F.col("b")) * F.greatest(n - F.col("a") - F.col("b"), F.lit(1.0))))
    telling = (held.select("feature", chi.alias("chi")).where(F.col("chi") >= LEAST_CHI_SQUARE)
                   .orderBy(F.desc("chi"), "feature").limit(MOST_FEATURES).toPandas())
    if telling.empty:
        return None
    known = spark.createDataFrame(telling[["feature"]].assign(column=range(len(telling))), "feature string, column long")
    rows = counts.select("row", "toxic").distinct().toPandas().set_index("row")
    cells = counts.join(F.broadcast(known), "feature").select("row", "column", "n").toPandas().sort_values(["row", "column"])
    place = pd.Series(range(len(rows)), index=rows.index)[cells["row"]].to_numpy()
    column, n = cells["column"].to_numpy(), cells["n"].to_numpy()

    toxic = rows["toxic"].to_numpy() == 1
    first, _ = fit_ordinal(place, column, np.log1p(n), toxic.astype(int), len(telling))
    score = np.bincount(place, first[column] * np.log1p(n), len(rows))
    grades = toxic.astype(int) + (toxic & (score > np.median(score[toxic])))
    weights, thresholds = fit_ordinal(place, column, np.log1p(n), grades, len(telling))
    return SeverityModel(dict(zip(telling["feature"], range(len(telling)))), weights, thresholds)


def score_severity(spark: SparkSession, documents: DataFrame, model: SeverityModel | None, reject_from: float = 0.5) -> DataFrame:
    """``documents`` with severity (expected grade, from 0) and toxic (severity of ``reject_from`` or more)."""
    if model is None:
        return documents.withColumns({"severity": F.lit(0.0), "toxic": F.lit(False)})
    shared = spark.sparkContext.broadcast(model)

    class Hits(dict):
        """Token to the model's features in it; nearly always none."""

        def __missing__(self, token: str) -> tuple[int, ...]:
            features = shared.value.features
            if len(self) >= WORD_MEMO:
                self.clear()
            found = self[token] = tuple(features[part] for part in word_features(token) if part in features)
            return found

    @F.pandas_udf("double")
    def severity(texts: pd.Series) -> pd.Series:
        if not HITS:
            HITS.append(Hits())
        hits, scores = HITS[0].__getitem__, []
        weights = shared.value.weights
        for text in texts:
            found = Counter(i for some in filter(None, map(hits, (text or "").split())) for i in some)
            scores.append(sum(weights[i] * np.log1p(n) for i, n in found.items()))
        return pd.Series(shared.value.expected(np.array(scores, float)))

    HITS: list[Hits] = []  # one per Python worker's copy of the function
    return documents.withColumn("severity", severity("text")).withColumn("toxic", F.col("severity") >= reject_from)


def severity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The severity of every document, by a model fitted on the labelled ones."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_severity(spark, documents, read_table(spark, tables_dir, "labels"))
    return score_severity(spark, documents, model).select("doc_id", "severity", "toxic")
