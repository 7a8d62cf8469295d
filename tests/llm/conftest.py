"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "river stone cloud amber field quiet lantern harbor maple thunder velvet copper".split()


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(40)) for _ in range(words))


def odd_rows() -> list[tuple]:
    """Copies, near copies, shared passages, nulls, blanks, short and very long texts, repeated rows."""
    base, passage = prose(1, 120), prose(2, 30)
    texts = [base, base.replace(" ", "\n", 3), base.replace("river", "RIVER", 1), base + " one more", prose(3, 60),
             f"{prose(4, 20)} {passage} {prose(5, 9)}", f"{passage} {prose(6, 40)}", f"{prose(7, 5)} {passage}",
             None, "", " \t\n ", "one", "one two", "ONE two", "a b c " * 40, prose(8, 9000), "é ß 漢字 😀 " * 20, passage, passage]
    rows = [(n, t, None if n % 7 == 3 else "en", None if n % 5 == 2 else f"s{n % 3}", None) for n, t in enumerate(texts)]
    return [*rows, rows[0], rows[8], (-5, base, "en", "s0", 1)]


@pytest.fixture(scope="session")
def docs(spark):
    """The odd rows with further columns whose names the jobs use for their own values."""
    return spark.createDataFrame([(*r, n % 2, "x") for n, r in enumerate(odd_rows())], SCHEMA + ", row int, kept string")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
