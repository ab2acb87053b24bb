"""Small document tables with odd rows."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, score string, id int, size int, component string, `n` int, segmentations string"


def docs_df(spark, rows):
    """Documents from (doc_id, text, lang, source), with extra columns whose
    names the operators use inside."""
    return spark.createDataFrame([(*r, "x", 1, 2, "c", 3, "s") for r in rows], SCHEMA)


def prose(seed: object, words: int, letters: str = "abcdefgh") -> str:
    r = random.Random(str(seed))
    return " ".join("".join(r.choices(letters, k=r.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, letterless, very long, repeated and tied rows."""
    same = prose(1, 40)
    rows = [
        (1, None, None, None),
        (2, "", "en", "a"),
        (3, " ?! 12 \t\n", "en", None),
        (4, prose(2, 60_000), "en", "a"),
        (5, same, "de", "b"),
        (6, same, "de", "b"),
        (6, same, "de", "b"),
        (7, same.upper() + "!", None, "c"),
        (8, "z" * 50_000, "de", "c"),
        (9, "one two", "en", "\U0001f600"),
        (10, "naïve ▁ \U0001f600 café", "en", "d"),
    ]
    return docs_df(spark, rows)
