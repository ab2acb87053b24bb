"""Stored forms: the index as Parquet and as text, ranking files, text dumps."""

from __future__ import annotations

import os

import pytest

from linkdex import session as S
from linkdex.sources import dump

# Made-up postings whose terms and titles hold separators, tabs and accents.
POSTINGS = [
    ("a\tb", "Title with\ttab", 0.1),
    ("C#", "x|y:z", 1 / 3),
    ("&amp", "Café (film)", 2.0**-40),
    ("##&", "{{T}}", 12345.678901234567),
    ("é", "d:|Datahub", 0.30102999566398114),
]


def test_read_corpus_paths(spark):
    base = S.scratch_dir(spark, "dump-text").removeprefix("file:")
    os.makedirs(f"{base}/dir")
    with open(f"{base}/one.txt", "w", newline="") as fh:
        fh.write("<title>A</title> [[B]]\n\n \t\nsplit\rline\r\nlast\n")
    with open(f"{base}/dir/two.txt", "w") as fh:
        fh.write("é &amp; x\n")
    lines = dump.read_corpus(spark, f"{base}/one.txt, {base}/dir").collect()
    assert sorted(r.line for r in lines) == sorted(
        ["<title>A</title> [[B]]", "", " \t", "split", "line", "last", "é &amp; x"]
    )


def test_strict_mode_rejects_untitled_lines(spark):
    from linkdex.operators import rank as RK
    from tests.conftest import lines_df

    RK.require_titles(lines_df(spark, ["<title>A</title>", "", " "]))
    with pytest.raises(ValueError):
        RK.require_titles(lines_df(spark, ["<title>A</title>", "no title [[A]]"]))
