"""Small corpora with odd rows. All texts, keys and passwords are made up for the tests."""

import random

import pytest

ODD = [(900, None, None), (901, "", "a"), (902, " \n\t ", "a"), (903, "one", None), (904, "é" * 50, "b"), (905, "one", None)]


def prose(seed: int, n: int) -> str:
    """Invented words; every seed gives others."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abdeiklmnorstu", k=draw.randint(3, 8))) for _ in range(n))


@pytest.fixture
def table(spark):
    """A documents table from (doc_id, text, source) rows, with columns named like those that jobs use inside."""
    def make(rows):
        schema = "doc_id long, text string, source string, key string, row int, hash long, stats string, label string, shard int"
        return spark.createDataFrame([(*r, "k", 1, 2, "s", "l", 3) for r in rows], schema)
    return make
