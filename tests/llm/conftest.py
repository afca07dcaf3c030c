"""A small made-up corpus with odd rows, and random words to build texts from."""

from __future__ import annotations

import random

import pytest

# Columns with names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, size string, first string, shard string, code string"


def words(rng: random.Random, n: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Made up for the tests: passages and copies between random words."""
    rng = random.Random(7)
    passage, long = words(rng, 70), words(rng, 400)
    edited = long.split()
    edited[50] = edited[300] = "changed"
    found = {
        1: words(rng, 60) + "\n" + passage + "  " + words(rng, 30),
        2: passage,
        3: words(rng, 10) + "\t" + passage + " " + passage,
        4: long,
        5: " ".join(edited),
        6: long,
        7: long.replace(" ", " \n", 3),
        8: None,
        9: "",
        10: " \n ",
        11: "one two",
        12: "One two",
        13: "ÄÖ ß     日本 " * 40,
        14: "same " * 120,
        15: "same " * 200,
        16: words(rng, 30_000),
        17: "!!! 123 ...",
    }
    return found | {i: words(rng, rng.randrange(1, 300)) for i in range(20, 60)}


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, "xx" if i % 7 else None, f"s{i % 3}" if i % 11 else None, len(t or ""), "a", "b", "c", "d", "e") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
