"""Small documents that the tests make up, with the rows that real corpora surprise with."""

from __future__ import annotations

import random

import pytest

from tests.conftest import data_root, spark

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies_ int, size string"

__all__ = ["data_root", "spark"]


def made_up_words(seed: int, count: int) -> list[str]:
    chance = random.Random(seed)
    return ["".join(chance.choices("abcdefghij", k=chance.randint(2, 8))) for _ in range(count)]


@pytest.fixture(scope="session")
def documents(spark):
    """A function that makes documents of texts; further columns clash with names that operators use."""

    def make(texts, langs=None, sources=None, ids=None):
        rows = [
            (
                ids[k] if ids else k,
                text,
                langs[k] if langs else None,
                sources[k] if sources else None,
                None,
                7,
                "extra",
            )
            for k, text in enumerate(texts)
        ]
        return spark.createDataFrame(rows, SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Null, empty, blank, very short and very long texts, repeats, and signs of many scripts."""
    long = " ".join(made_up_words(1, 30_000))
    return [None, "", " \n\t ", "a", "A", "a b c", long, long.upper(), "漢字 é́ 😀\x00 ▁ x", "x" * 3000, "a"]
