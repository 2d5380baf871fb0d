"""Language identification: multinomial naive Bayes over hashed character n-grams.

Counts come from every labelled document; the matrix of log-probabilities (languages x buckets)
is broadcast, and each batch of texts is scored in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.blocks import mix, text_blocks
from ledgerline.llm.counts import count_features, dense
from ledgerline.llm.tables import read_documents

BUCKETS = 1 << 15
ORDERS = (1, 2, 3)
UNKNOWN = "und"


def character_ngrams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order: the bucket of every n-gram of characters, and its document. A-Z counts as
    lower case; n-grams never cross documents."""
    lead = (data & 0xC0) != 0x80
    position = np.concatenate([[0], np.cumsum(lead)])[offsets]  # in characters
    chars = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32).astype(np.uint64)
    chars = chars + np.uint64(32) * ((chars >= 65) & (chars <= 90))
    document = np.repeat(np.arange(len(offsets) - 1), np.diff(position))
    total = np.zeros(len(chars), np.uint64)
    for order in range(1, max(ORDERS) + 1):
        count = len(chars) - order + 1
        if count <= 0:
            return
        total = total[:count] * np.uint64(0x110000) + chars[order - 1 :]
        whole = document[:count] == document[order - 1 :]
        buckets = mix(total + np.uint64(order << 60)) & np.uint64(BUCKETS - 1)
        yield buckets[whole].astype(np.int64), document[:count][whole]


@dataclass
class LanguageModel:
    languages: list[str]
    log_odds: np.ndarray  # languages x buckets
    prior: np.ndarray

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the likeliest language of each text and its probability; of equally likely
        languages, the first by name."""
        score = np.tile(self.prior, (len(offsets) - 1, 1))
        for buckets, document in character_ngrams(data, offsets):
            for k, row in enumerate(self.log_odds):
                score[:, k] += np.bincount(document, row[buckets], len(score))
        best = score.argmax(1)
        return best, 1 / np.exp(score - score.max(1, keepdims=True)).sum(1)


def fit(docs: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Learn from every row of ``docs`` whose lang is not null; languages are whatever lang holds."""
    labelled = docs.filter("lang is not null").select("lang", F.coalesce("text", F.lit("")).alias("text"))

    def count(batch: pa.RecordBatch, totals: dict[str, np.ndarray]) -> None:
        lang = np.asarray(batch.column("lang").to_pylist(), object)
        for first, data, offsets in text_blocks(batch):
            names, number = np.unique(lang[first : first + len(offsets) - 1].astype(str), return_inverse=True)
            per_name = np.zeros((len(names), BUCKETS + 1), np.int64)
            per_name[:, BUCKETS] = np.bincount(number, minlength=len(names))
            for buckets, document in character_ngrams(data, offsets):
                cell = number[document] * (BUCKETS + 1) + buckets
                per_name += np.bincount(cell, minlength=per_name.size).reshape(per_name.shape)
            for name, row in zip(names, per_name, strict=True):
                totals[name] = totals.get(name, 0) + row

    found = count_features(labelled, count)
    languages = sorted(found)
    counts = np.array([dense(found[name], BUCKETS + 1) for name in languages]).reshape(-1, BUCKETS + 1)
    grams = counts[:, :BUCKETS] + smoothing
    return LanguageModel(
        languages,
        np.log(grams / grams.sum(1, keepdims=True)),
        np.log(counts[:, BUCKETS] / max(counts[:, BUCKETS].sum(), 1)),
    )


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per row of ``docs``: doc_id, lang_pred and score (0 to 1).

    Texts that are null or have no letter are ``und`` with score 0, as are all texts if the model
    was given no labelled row. Repeated rows are scored alike; other columns play no part.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            best, score = np.full(len(batch), -1), np.zeros(len(batch))
            if model.languages:
                for first, data, offsets in text_blocks(batch):
                    rows = slice(first, first + len(offsets) - 1)
                    best[rows], score[rows] = model.predict(data, offsets)
            lettered = np.array(batch.column("lettered").to_pylist(), bool)
            best[~lettered], score[best == -1] = -1, 0
            score[best == -1] = 0
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)],
                names=["doc_id", "lang_pred", "score"],
            )

    texts = docs.select("doc_id", "text", F.coalesce(F.rlike("text", F.lit(r"\p{L}")), F.lit(False)).alias("lettered"))
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(task, f"doc_id {doc_id}, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of those that name theirs;
    ``held_out`` marks the documents that the model has not seen."""
    docs = read_documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit(docs.filter(~held_out))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
