"""Token counts without encoding: most words of a text are tokens of the vocabulary as they stand.

A byte-level tokenizer first splits a text into pre-tokens (words with the space before them,
numbers, runs of signs) and then merges the bytes of each by itself. Which strings of the vocabulary
come out of that as one token is proved once, by encoding them all. Pre-tokens among them count one
and are looked at no further; only the rest is merged, each distinct one once a task.
"""

from __future__ import annotations

import json
import os
import sys
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read_documents

# How byte-level tokenizers split a text: a public pattern, which every one of them shares.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CLASSES = (r"\p{L}", r"\p{N}", r"[^\s\p{L}\p{N}]")
WORD_GAP = regex.compile("(?<=[0-9A-Za-z]) (?=[0-9A-Za-z])")  # a pre-token always starts at this space
SLICE = 1 << 20
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}


def _tokenizer(definition: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def whole_tokens(definition: str) -> frozenset[str]:
    """The strings of the vocabulary that encode as one token when they stand alone."""
    tokenizer = _tokenizer(definition)
    strings = {tokenizer.decode([i]) for i in range(tokenizer.get_vocab_size())} - {""}
    found = sorted(text for text in strings if "�" not in text)
    encoded = tokenizer.encode_batch_fast(found, add_special_tokens=False)
    return frozenset(text for text, tokens in zip(found, encoded, strict=True) if len(tokens) == 1)


def disputed_characters(definition: str) -> frozenset[str]:
    """The characters that the library takes for another class (letter, number, sign) than
    ``PRE_TOKEN`` does, because each follows its own version of Unicode.

    All characters of a class in a row are one pre-token, unless some are disputed."""
    split = _tokenizer(definition).pre_tokenizer.pre_tokenize_str
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    disputed: set[str] = set()
    for example, kind in zip("a1!", CLASSES, strict=True):
        members = "".join(regex.findall(kind, every))
        for _, (start, end) in split(members):
            if len(split(example + members[start])) > 1:
                disputed.update(members[start:end])
    return frozenset(disputed)


class TokenCounter:
    """Counts tokens as the library would; keeps the counts of up to ``max_words`` merged words."""

    def __init__(self, definition: str, whole: frozenset[str], disputed: frozenset[str], max_words: int = 500_000):
        self.library, self.whole, self.disputed = _tokenizer(definition), whole, disputed
        self.max_words = max_words
        self.merged: dict[str, int] = {}
        parts = json.loads(definition)
        added = parts["added_tokens"]
        self.split_alike = (
            BYTE_LEVEL.items() <= (parts["pre_tokenizer"] or {}).items()
            and parts["normalizer"] is None
            and not any(token[flag] for token in added for flag in ("single_word", "lstrip", "rstrip"))
        )
        names = sorted((token["content"] for token in added), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, names)) or "(?!)")

    def count(self, text: str) -> int:
        if not self.split_alike:
            return len(self.library.encode(text, add_special_tokens=False))
        total = 0
        for part in slices(text):
            sections = self.special.split(part)
            total += len(sections) - 1 + sum(map(self._count_section, sections))
        return total

    def _count_section(self, text: str) -> int:
        if not text.isascii() and not self.disputed.isdisjoint(text):
            words = [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]
        else:
            words = PRE_TOKEN.findall(text)
        rest = [word for word in words if word not in self.whole]
        new = set(rest).difference(self.merged)
        if new:
            if len(self.merged) > self.max_words:
                self.merged.clear()
                new = set(rest)
            new = list(new)
            encoded = self.library.encode_batch_fast(new, add_special_tokens=False)
            self.merged.update(zip(new, map(len, encoded), strict=True))
        return len(words) - len(rest) + sum(map(self.merged.__getitem__, rest))


def slices(text: str) -> Iterator[str]:
    """A long text in parts that are split into pre-tokens as the whole would be."""
    start = 0
    while len(text) - start > SLICE and (gap := WORD_GAP.search(text, start + SLICE)):
        yield text[start : gap.start()]
        start = gap.start()
    yield text[start:]


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than
    ``limit`` tokens), as the tokenizers library counts them, without any that it would add.

    Special tokens whose strings stand in a text count as one token each, as by the library's
    default. Null texts count as empty and have no tokens. Repeated rows are counted alike; other
    columns play no part. ``tokenizer_file`` is read by Spark's driver and sent to the executors.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    proved = (definition, whole_tokens(definition), disputed_characters(definition))
    shared = docs.sparkSession.sparkContext.broadcast(proved)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        counter = TokenCounter(*shared.value)
        for batch in batches:
            sizes, counts = [], []
            for value in batch.column("text"):
                text = value.as_py() or ""
                sizes.append(len(text.encode()))
                counts.append(counter.count(text))
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64())]
            yield pa.record_batch(columns, names=["doc_id", "n_bytes", "n_tokens"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", "text").mapInArrow(task, f"doc_id {doc_id}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def default_tokenizer() -> str:
    """The tokenizer that ``document_token_counts`` uses, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and which are too long for a context of 512."""
    return count_tokens(read_documents(spark, folder), default_tokenizer(), 512)
