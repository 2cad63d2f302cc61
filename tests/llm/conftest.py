"""Documents for the corpus tests: all texts are made up for the test."""

from __future__ import annotations

import random

import pytest

from logmart.sources.workspace import Workspace

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size int, `group` string"


@pytest.fixture
def work(spark):
    with Workspace(spark) as workspace:
        yield workspace


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words)]


@pytest.fixture(scope="session")
def docs(spark):
    """Nulls, empty and long texts, copies, near copies, a repeated row and columns with clashing names."""
    long, base = prose(1, 6000), prose(2, 60)
    texts = [
        None, "", "  \t", "one", "Two  words", "two words", " ".join(base), " ".join(base).upper(), "\n".join(base),
        " ".join([*base[:-1], "other"]), " ".join(base[:30]), " ".join(long), " ".join(long[:-3]),
        "write to jo.doe@mail.example.com or +1 (017) 555-7713, 10.0.0.1", "Licensed under the Apache License, Version 2.0.",
        "a  b <|endoftext|> it's  \n\n über 12 ", "Two words",
    ]
    rows = [(i, t, "en", None if i == 3 else f"s{i % 3}", None if t is None else len(t), i, "g") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[6]], SCHEMA)
