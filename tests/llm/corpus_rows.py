"""Small document tables for the corpus tests. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def prose(seed: int, words: int, size: int = 400) -> str:
    """Random sentences over a vocabulary of ``size`` made-up words."""
    pick = random.Random(seed)
    names = ["".join(random.Random(1000 + i).choices("abdeiklmnorstuäé", k=3 + i % 6)) for i in range(size)]
    return " ".join(pick.choices(names, weights=[1 / (i + 1) for i in range(size)], k=words))


def odd_rows() -> list[tuple]:
    """Null, empty, blank, tiny, very long, repeated and null-keyed rows."""
    long = prose(1, 30_000)
    return [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        (3, " \n\t ", "en", "a", 4),
        (4, "One two", "en", "b", 7),
        (5, long, "en", "b", len(long)),
        (6, prose(2, 80), None, None, 400),
        (6, prose(2, 80), None, None, 400),
        (None, prose(3, 60), "de", "a", 300),
        (7, "é" * 50 + " " + prose(4, 40), "fr", "ü", 300),
    ]


def frame(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, SCHEMA)
