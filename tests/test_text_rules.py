"""Per-line rules: blanks, titles, links, bodies, markup and the tokenizer."""

from __future__ import annotations

import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linkdex.functions import text as T

ASCII_SPACE = " \t\n\x0b\x0c\r"


def brute_tokens(s: str) -> list[str]:
    """The tokenizer rule, written out character by character.

    Word characters are letters, decimal digits, '_' and combining marks that
    follow a word character.  The text is cut at every boundary between a
    word character and anything else (or the text's edge), ASCII white space
    touching a cut is removed and empty pieces are dropped.
    """
    word = []
    for i, c in enumerate(s):
        cat = unicodedata.category(c)
        if cat.startswith("L") or cat == "Nd" or c == "_":
            word.append(True)
        elif cat == "Mn" and i > 0 and word[i - 1]:
            word.append(True)
        else:
            word.append(False)
    n = len(s)
    cuts = set()
    for i in range(n + 1):
        left = word[i - 1] if i > 0 else None
        right = word[i] if i < n else None
        if left is None and right is None:
            continue
        if left is None or right is None:
            if left or right:
                cuts.add(i)
        elif left != right:
            cuts.add(i)
    bounds = sorted(cuts | {0, n})
    out = []
    for a, b in zip(bounds, bounds[1:]):
        piece = s[a:b]
        if a in cuts:
            piece = piece.lstrip(ASCII_SPACE)
        if b in cuts:
            piece = piece.rstrip(ASCII_SPACE)
        if piece:
            out.append(piece)
    return out


def spark_tokens(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", T.tokens("t").alias("k")).collect()
    return {r.i: list(r.k) for r in rows}


# Made-up texts for the test.
TOKEN_CASES = {
    "Hello, world!": ["Hello", ",", "world", "!"],
    "don't stop": ["don", "'", "t", "stop"],
    "a , ; b": ["a", ", ;", "b"],
    "3.14 x_y": ["3", ".", "14", "x_y"],
    "café Ñu": ["café", "Ñu"],
    " , a . ": [" ,", "a", ". "],
    "   ": ["   "],
    "": [],
    "éa b": ["éa", "b"],
}


def test_token_examples(spark):
    texts = list(TOKEN_CASES)
    got = spark_tokens(spark, texts)
    for i, t in enumerate(texts):
        assert got[i] == TOKEN_CASES[t], t
        assert brute_tokens(t) == TOKEN_CASES[t], t


_alphabet = st.sampled_from(list("ab_9 ,.;'!\t\n-é") + ["́", " ", "Ω", "٣", "\x0b", "&", "#"])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=_alphabet, max_size=14), min_size=1, max_size=40))
def test_tokenizer_matches_rule(spark, texts):
    got = spark_tokens(spark, texts)
    for i, t in enumerate(texts):
        assert got[i] == brute_tokens(t), repr(t)


def one(spark, expr, value):
    df = spark.createDataFrame([(value,)], "line string")
    return df.select(expr.alias("x")).first()["x"]


@pytest.mark.parametrize(
    "line,blank",
    [(None, True), ("", True), (" \t ", True), ("\x00\x1f ", True), (" ", False), (" x ", False)],
)
def test_blank(spark, line, blank):
    assert one(spark, T.is_blank("line"), line) is blank


def test_titles(spark):
    assert one(spark, T.raw_title(), '<title xml:lang="qa">T</title>') == "T"
    assert one(spark, T.literal_title(), '<title xml:lang="qa">T</title>') is None
    assert one(spark, T.raw_title(), "<title></title>") == ""
    assert one(spark, T.raw_title(), "no title [[A]]") is None
    assert one(spark, T.clean_title(), "<title> \tA b\t </title>") == "A b"
    assert one(spark, T.raw_title(), "<text>x</text><title>Late</title>") == "Late"


def test_links(spark):
    line = "<title>A</title>[[B]] [[B]] [[A|alias]] [[]] [[File:x|[[C]] y]] [[ D ]] [[E#s]]"
    assert one(spark, T.raw_links(), line) == ["B", "B", "A|alias", "", "File:x|[[C", " D ", "E#s"]
    assert one(spark, T.clean_links(T.raw_links()), line) == ["B", "B", "A|alias", "File:x|C", "D", "E#s"]


def test_body_and_markup(spark):
    line = "<title>A</title><comment>[[B]]</comment><text bytes='3'>x [[y]] &lt;b&gt; &amp;</text>"
    assert one(spark, T.body(), line) == "x [[y]] &lt;b&gt; &amp;"
    assert one(spark, T.strip_markup(T.body()), line) == "x  y   ;b ; &amp;"
    assert one(spark, T.body(), "<title>A</title><text>never closed") is None
    assert one(spark, T.body(), "<title>A</title><text></text>") == ""


def test_namespace_prefix(spark):
    assert one(spark, T.namespace_prefix("line"), "WP:X") == "WP"
    assert one(spark, T.namespace_prefix("line"), "d:|Datahub") == "d"
    assert one(spark, T.namespace_prefix("line"), "Plain") is None
