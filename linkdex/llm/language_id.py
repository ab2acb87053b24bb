"""Language identification by compression.

A text compresses best with a dictionary of its own language.  Each language
gets a raw-content Zstandard dictionary cut from texts of that language; a
text is compressed once with each dictionary, window by window, and the
language with the fewest bytes wins.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"

# Windows are compressed one by one, so matches inside a long text never drown
# the matches with the dictionary.
WINDOW_BYTES = 2048
LEVEL = 3

# Characters taken from a long text to learn from, and the length below which a
# text is too short to teach much.
PIECE = 1000
BRIEF = 20

_NOT_LETTERS = re.compile(r"[\W\d_]+")


@dataclass(frozen=True)
class LanguageModel:
    """Dictionary bytes by language, the most frequent language first."""

    dictionaries: dict[str, bytes]

    def compressors(self) -> dict[str, zstandard.ZstdCompressor]:
        out = {}
        for lang, content in self.dictionaries.items():
            d = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            d.precompute_compress(level=LEVEL)
            out[lang] = zstandard.ZstdCompressor(dict_data=d, write_content_size=False, write_dict_id=False)
        return out


def letters(text: str) -> bytes:
    """Lower-case words of a text, single spaces around and between them;
    empty when the text has no letter."""
    words = _NOT_LETTERS.sub(" ", text.lower()).strip()
    # Some number signs, such as a raised 2, pass for word characters.
    return f" {words} ".encode("utf-8", "replace") if any(map(str.isalpha, words)) else b""


def fit_language_model(
    docs: DataFrame, text: str = "text", lang: str = "lang", max_texts: int = 400, dict_bytes: int = 131_072
) -> LanguageModel:
    """Cut a dictionary for every language of ``docs``.

    The words of at most ``max_texts`` distinct texts per language, drawn in
    the order of a hash of the text, fill ``dict_bytes``.  Of a text longer
    than ``PIECE`` characters, a piece from a random place is taken.  Texts of
    a few words are used only where a language has not enough others.  Rows
    with a null text or language are not used.

    Each language has a share of its hash range drawn that holds twice the
    texts needed, so no task ranks a whole language.
    """
    spark = docs.sparkSession
    usable = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(text).alias("pick"))
    usable = usable.filter("lang IS NOT NULL AND text IS NOT NULL").withColumn("brief", F.length("text") < BRIEF)
    counts = usable.groupBy("lang", "brief").agg(F.count("text").alias("n"), F.approx_count_distinct("pick").alias("texts"))
    rows, shares = Counter(), []
    for r in counts.collect():
        rows[r["lang"]] += r["n"]
        shares.append((r["lang"], r["brief"], min(1.0, 2 * max_texts / max(r["texts"], 1))))
    shares = F.broadcast(spark.createDataFrame(shares, "lang string, brief boolean, share double"))
    place = F.pmod(F.hash("pick"), F.greatest(F.length("text") - PIECE, F.lit(0)) + 1) + 1
    drawn = (
        usable.join(shares, ["lang", "brief"])
        .filter(F.pmod("pick", F.lit(1 << 30)) < F.col("share") * (1 << 30))
        .select("lang", "brief", "pick", F.substr("text", place, F.lit(PIECE)).alias("text"))
        .distinct()
    )
    texts: dict[str, list[str]] = {}
    for row in sorted(drawn.collect()):
        texts.setdefault(row["lang"], []).append(row["text"])
    ranked = sorted(texts, key=lambda x: (-rows[x], x))
    contents = {x: b"".join(map(letters, texts[x][:max_texts]))[:dict_bytes] for x in ranked}
    return LanguageModel({x: content for x, content in contents.items() if content})


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text", min_margin: float = 0.002) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``accepted``.

    ``lang_pred`` is the language whose dictionary gives the fewest bytes; on
    a tie, the one with more training rows.  ``und`` stands for texts that are
    null or hold no letter, and for every text when the model knows no
    language.  ``score`` grows from 0 to 1 with the lead over the second
    language.  ``accepted`` is false for ``und`` and where that lead is below
    ``min_margin`` of the bytes.  Existing columns of these names are replaced.
    """

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tools = model.compressors()
        names, compress = list(tools), [t.compress for t in tools.values()]

        def one(value: str | None) -> tuple[str, float, bool]:
            data = letters(value) if value is not None else b""
            if not data or not names:
                return UNKNOWN, 0.0, False
            windows = [data[i : i + WINDOW_BYTES] for i in range(0, len(data), WINDOW_BYTES)]
            sizes = np.array([sum(len(f(w)) for w in windows) for f in compress], dtype=float)
            best = int(sizes.argmin())
            if len(names) == 1:
                return names[0], 1.0, True
            lead = float(np.partition(sizes, 1)[1] - sizes[best])
            # Each byte of lead doubles the odds of the best language.
            odds = np.exp2(np.maximum(sizes[best] - sizes, -1000.0))
            return names[best], float(1.0 / odds.sum()), lead >= min_margin * sizes[best] and lead > 0

        for batch in batches:
            yield pd.DataFrame([one(t) for t in batch], columns=["lang_pred", "score", "accepted"])

    found = docs.withColumn("__found", classify(F.col(text)))
    return found.withColumns({c: F.col(f"__found.{c}") for c in ("lang_pred", "score", "accepted")}).drop("__found")
