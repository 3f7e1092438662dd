"""Small corpora that the tests make up; words and ids have no meaning."""

from __future__ import annotations

import random

import pytest

from pyspark.sql.types import LongType, StringType, StructField, StructType

TEXTS = StructType([StructField("doc_id", LongType()), StructField("text", StringType()),
                    StructField("lang", StringType()), StructField("source", StringType()),
                    StructField("n_chars", LongType())])


def sentence(words: int, seed: int) -> list[str]:
    """Invented words that are the same for the same seed."""
    chosen = random.Random(seed)
    return ["".join(chosen.choices("abdeiklmnorstu", k=chosen.randint(2, 9))) for _ in range(words)]


def corpus_rows() -> list[tuple]:
    """Copies, edited copies, repeated lines, and odd rows: nulls, blanks, one word, a very long text."""
    texts = []
    for i in range(12):
        words = sentence(90, i)
        texts.append(" ".join(words))
        for edit in range(i % 4):
            changed = list(words)
            changed[7 * edit + 3] = f"Edit{edit}"
            texts.append(" ".join(changed))
    texts += [texts[0], texts[0].upper(), texts[3] + "\n" + texts[5], "one", "one", "two words", "\n\n", "", "   ", None]
    texts += ["shared line of seven words here again\n" + " ".join(sentence(40, 100 + i)) for i in range(5)]
    texts.append(" ".join(sentence(30_000, 7)))
    return [(i * 3 + 1, text, "en", f"s{i % 3}" if i % 7 else None, len(text or "")) for i, text in enumerate(texts)]


@pytest.fixture()
def corpus(spark):
    return spark.createDataFrame(corpus_rows(), TEXTS)


@pytest.fixture()
def nothing(spark):
    return spark.createDataFrame([], TEXTS)
