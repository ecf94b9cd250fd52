"""Cleans a corpus of documents and packs it for training, stage by stage.

Each stage reads what the one before it kept, from Parquet on shared storage:
toxic documents go, repeated passages are cut, one document of each group of near duplicates
stays, secrets are masked, and the rest is packed into sequences of token ids.

``run(spark, tables_dir)`` returns the packed pieces. The vocabulary is read from the folder
named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncscope.llm.byte_bpe import RANK_FILE
from syncscope.llm.ngram_join import one_of_each_group
from syncscope.llm.packing import pack_documents
from syncscope.llm.passage_dedup import remove_repeated_passages
from syncscope.llm.secret_scan import redact_secrets
from syncscope.llm.shared import read_table, stored
from syncscope.llm.toxicity import fit_severity, score_severity


def _with_lengths(documents: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of documents, with n_chars as the text is now."""
    return documents.withColumn("n_chars", F.length("text").cast("long")).select(*columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose expected severity stays below the limit, by a model fitted on the labelled ones."""
    model = fit_severity(spark, docs, read_table(spark, tables_dir, "labels"))
    return score_severity(spark, docs, model).where("not toxic").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds; those of which nothing is left go."""
    cut = remove_repeated_passages(spark, docs).where("n_removed_words = 0 or text rlike '[^ \\\\t-\\\\r]'")
    return _with_lengths(cut, docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near duplicates, that with the smallest doc_id."""
    return one_of_each_group(spark, docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with every secret replaced by the name of its kind."""
    return _with_lengths(redact_secrets(spark, docs), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents in sequences of at most 1024 token ids."""
    return pack_documents(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_passages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table documents; each result is stored before the next stage reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
