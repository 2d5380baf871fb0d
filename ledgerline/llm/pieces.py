"""SentencePiece encoding and decoding with a table of distinct chunks.

A chunk is a run of whitespace markers and the word after it. Where no piece of the vocabulary
crosses from a word to a marker, chunks are encoded independently of each other: each distinct
one is segmented once, and a text's ids are those of its chunks in order.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read_documents

MARKER = "▁"
CHUNK = re.compile(" *[^ ]+| +")
TEXTS_AT_ONCE = 256


class ChunkTable:
    """Ids of the distinct chunks seen so far, and the decoded text of those that decode to another one;
    starts anew after ``max_chunks``, which bounds its memory and changes no result."""

    def __init__(self, model: bytes, max_chunks: int = 300_000):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        self.max_chunks = max_chunks
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        self.independent = MARKER in pieces and not any(MARKER in piece.lstrip(MARKER) for piece in pieces)
        self.ids: dict[str, bytes] = {}  # four bytes an id
        self.decoded: dict[str, str] = {}

    def _segment(self, chunks: list[str]) -> None:
        """Add chunks to the table. The library puts a marker before every text but an empty one;
        it stands for the chunk's first space."""
        ids = self.library.encode([chunk[1:] for chunk in chunks], num_threads=1)
        texts = self.library.decode(ids, num_threads=1)
        self.ids.update(zip(chunks, map(_packed, ids), strict=True))
        self.decoded.update((chunk, " " + text) for chunk, text in zip(chunks, texts, strict=True) if chunk[1:] != text)
        self.ids[" "] = _packed([self.library.piece_to_id(MARKER)])
        self.decoded.pop(" ", None)

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[str]]:
        """The ids of each text as the library gives them, and the text that it decodes them to."""
        if not self.independent:
            ids = self.library.encode(texts, num_threads=1)
            return [np.array(found, np.int32) for found in ids], self.library.decode(ids, num_threads=1)
        marked = [self.library.normalize(text).replace(MARKER, " ") if text else "" for text in texts]
        chunks = [CHUNK.findall(text) for text in marked]
        if len(self.ids) > self.max_chunks:
            self.ids.clear()
            self.decoded.clear()
        if new := set(chain.from_iterable(chunks)).difference(self.ids):
            self._segment(list(new))
        ids = [np.frombuffer(b"".join(map(self.ids.__getitem__, found)), np.int32) for found in chunks]
        return ids, [self._decode(text, found)[1:] for text, found in zip(marked, chunks, strict=True)]

    def _decode(self, text: str, chunks: list[str]) -> str:
        if self.decoded.keys().isdisjoint(chunks):
            return text
        return "".join([self.decoded.get(chunk, chunk) for chunk in chunks])


def _packed(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """One row per row of ``docs``: doc_id, ids (as the library encodes the whole text, without begin
    or end ids) and decoded (the text of these ids).

    ``model_file`` is read by the driver and sent to the executors. Null texts count as empty and
    have no ids. Repeated rows are encoded alike; other columns play no part.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ChunkTable(model.value)
        for batch in batches:
            for first in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(first, TEXTS_AT_ONCE)
                ids, decoded = table.encode([text or "" for text in part.column("text").to_pylist()])
                yield pa.record_batch(
                    [part.column("doc_id"), pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())],
                    names=["doc_id", "ids", "decoded"],
                )

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(task, f"doc_id {doc_id}, ids array<int>, decoded string")


def default_model() -> str:
    """The model that ``document_tokens`` uses, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the text they decode to."""
    return encode(read_documents(spark, folder), default_model()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
