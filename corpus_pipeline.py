"""Preparing a training corpus from documents: toxic texts go, of exact and near copies one stays,
sources are mixed to their target weights, and what remains is tokenised.

Each stage takes (spark, docs, folder) and returns the next stage's documents; the last returns
token ids. Between stages the documents are written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import exact_copies, mixing, near_copies, pieces, toxicity
from ledgerline.llm.tables import keep, read_documents, read_labels


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return toxicity.without_toxic(docs, read_labels(spark, folder))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return exact_copies.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_copies.without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixing.mixed(docs)


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pieces.encode(docs, pieces.default_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``: doc_id, ids and decoded text."""
    docs = read_documents(spark, folder)
    for _, stage in STAGES[:-1]:
        docs = keep(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
