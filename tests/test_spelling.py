"""Spelling suggestions, against a comparison of every word with every term."""

from __future__ import annotations

import random

import pytest

from linkdex.operators.spelling import spelling_suggestions
from tests.conftest import assert_same_rows


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def model(words, terms):
    usable = [(t, df, t.lower()) for t, df in terms if any(c.isalpha() or c.isdecimal() for c in t)]
    for word, uses, df in words:
        if df == 0:
            typed = word.lower()
            most = 1 if len(typed) <= 5 else 2
            near = (t for t in usable if abs(len(t[2]) - len(typed)) <= most)
            found = min(((d, -n, t) for t, n, known in near if (d := distance(typed, known)) <= most), default=None)
            yield (word, uses, found[2], found[0], -found[1]) if found else (word, uses, None, None, None)


def test_words_of_every_length(spark):
    """Made-up terms of 1 to 40 characters, each typed with up to three edits."""
    r = random.Random(3)
    terms, words = {"!?": 9, "": 2, "É": 3, "7": 1}, {"?": 0, "": 0, "e": 0, "\U0001f600a": 0}
    for i in range(240):
        term = "".join(r.choices("abABé\U0001f600", k=1 + i % 40))
        terms[term] = r.randint(1, 4)
        typed = list(term)
        for _ in range(r.randint(0, 3)):
            at = r.randrange(len(typed) + 1)
            typed[at : at + r.randint(0, 1)] = r.choices("abc", k=r.randint(0, 1))
        words["".join(typed).swapcase()] = 0
    words = [(w, 1, terms.get(w, 0)) for w in words]
    got = spelling_suggestions(
        spark.createDataFrame(words, "word string, uses bigint, df bigint"),
        spark.createDataFrame(list(terms.items()), "term string, df bigint"),
    )
    assert_same_rows(got.collect(), model(words, terms.items()))
