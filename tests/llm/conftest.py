"""Small document tables with missing values, repeated rows, ties and column names that operators use themselves."""

from __future__ import annotations

import random

import pytest

SCHEMA = ("doc_id long, text string, lang string, source string, row string, name string, size int, _key int, "
          "weight double, component string, doc string, at int")


def sentence(rng: random.Random, words: int) -> str:
    """Words made up for the test."""
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(1, 9))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    rng = random.Random(5)
    shared = sentence(rng, 60)
    texts = [None, "", " \n\t ", "one", "Ärger über Öl 🙂\x1c\u00a0x", sentence(rng, 9000), "a" * 5000, "ab" * 300,
             shared, shared, shared + ".", "start " + shared, shared[30:] + " end " + shared[:150],
             "x\ny\nz\nx\ny\nz\nw", "l1\nl2\nl3\nl4\nl5", "l0\nl2\nl3\nl4\nl9", "\n\n\n\n\n", "### $$ %% " * 40,
             *[sentence(rng, rng.randint(1, 300)) for _ in range(30)]]
    rows = [(i * 3 % 101, t, rng.choice(["en", "de", None]), rng.choice(["a", "b", "ö", None]), "r", "n", 1, 2, 3.0, "c", "d", 4)
            for i, t in enumerate(texts)]
    return rows


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """Unique ids."""
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def clashing_docs(spark, odd_rows):
    """The same with repeated rows, missing ids and one id for different texts."""
    more = [(None, *r[1:]) for r in odd_rows[5:12]] + [(7, *r[1:]) for r in odd_rows[8:11]] + odd_rows[:6]
    return spark.createDataFrame(odd_rows + more, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
