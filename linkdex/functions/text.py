"""Text rules of the dump format, written as Spark column expressions.

Everything here stays inside the JVM: patterns are Java regular expressions
evaluated by ``rlike``, ``regexp_extract_all`` and ``regexp_replace``, so the
operators that use them keep whole-stage code generation and need no Python
workers.  ``(?s)`` lets ``.`` cross line breaks, so a page is one record even
if a line terminator slipped into it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line is blank when it holds no code point above U+0020.
NOT_BLANK = r"[^\x00-\x20]"

# Raw title: first <title ...>...</title>, attributes on the tag allowed.
RAW_TITLE = r"(?s)<title.*?>(.*?)</title>"

# Literal title: text between the first bare <title> and the next </title>.
CLEAN_TITLE = r"(?s)<title>(.*?)</title>"

# Link: the text inside every shortest [[...]] of the whole line.
LINK = r"(?s)\[\[(.*?)\]\]"

# Body: the first shortest <text ...>...</text> element.
BODY = r"(?s)<text.*?>(.*?)</text>"

# Markup replaced by one space before tokenizing: link brackets and the
# angle-bracket entities without their ';'.
MARKUP = r"\[\[|\]\]|&lt|&gt"

# Leading and trailing code points up to U+0020.
EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"

# Terms of a body: the pieces left by cutting at every word boundary and
# removing the ASCII white space that touches a cut.  Word characters are
# letters, decimal digits, '_' and combining marks that follow one.  The four
# branches are: a word; a body without any word (kept whole); leading
# punctuation (its leading spaces touch no cut); any other punctuation run
# (kept up to its last non-space character, or to the end of the text).
_W = r"\p{L}\p{Nd}_"
_SP = r"\s\x0B"
TOKEN = (
    rf"[{_W}][{_W}\p{{Mn}}]*"
    rf"|^[^{_W}]+\z"
    rf"|^[^{_W}]*[^{_W}{_SP}]"
    rf"|[^{_W}{_SP}](?:[^{_W}]*(?:\z|[^{_W}{_SP}]))?"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(line: Column | str) -> Column:
    """True for a null, empty or whitespace-only (code points <= U+0020) line."""
    c = _col(line)
    return c.isNull() | ~c.rlike(NOT_BLANK)


def first_match(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Group ``group`` of the first match of ``pattern``; null when none.

    ``regexp_extract`` would give '' for a missing match, which cannot be told
    apart from an empty element such as ``<title></title>``.
    """
    return F.get(F.regexp_extract_all(_col(text), F.lit(pattern), group), 0)


def match_to_explode(text: Column | str, pattern: str, group: int = 1) -> Column:
    """``first_match`` in an array of one, or an empty array when none.

    Exploding it drops the rows without a match and runs the pattern once a
    row; a filter on ``first_match`` runs it again for the column it keeps.
    """
    return F.slice(F.regexp_extract_all(_col(text), F.lit(pattern), group), 1, 1)


def trim_control(text: Column | str) -> Column:
    """Trim code points up to U+0020 from both ends (Spark's trim only drops ' ')."""
    return F.regexp_replace(_col(text), EDGE_CONTROL, "")


def raw_title(line: Column | str = "line") -> Column:
    """Raw-dialect title: tag attributes allowed, untrimmed, null if absent."""
    return first_match(line, RAW_TITLE)


def literal_title(line: Column | str = "line") -> Column:
    """Title between a literal <title> and the next </title>, untrimmed."""
    return first_match(line, CLEAN_TITLE)


def clean_title(line: Column | str = "line") -> Column:
    """Clean-dialect title: the literal title trimmed of control and space."""
    return trim_control(literal_title(line))


def raw_links(line: Column | str = "line") -> Column:
    """Every shortest [[...]] of the line, in order, repeats kept, untrimmed."""
    return F.regexp_extract_all(_col(line), F.lit(LINK), 1)


def clean_links(links: Column) -> Column:
    """Clean-dialect links from raw ones: '[[' removed, trimmed, empties dropped."""
    cleaned = F.transform(links, lambda x: trim_control(F.replace(x, F.lit("[["), F.lit(""))))
    return F.filter(cleaned, lambda x: x != F.lit(""))


def body(line: Column | str = "line") -> Column:
    """Text of the first <text ...>...</text> element; null when never closed."""
    return first_match(line, BODY)


def strip_markup(text: Column | str) -> Column:
    """Replace '[[', ']]', '&lt' and '&gt' by one space, left to right."""
    return F.regexp_replace(_col(text), MARKUP, " ")


def tokens(text: Column | str) -> Column:
    """Array of the terms of a stripped body, in order (see ``TOKEN``)."""
    return F.regexp_extract_all(_col(text), F.lit(TOKEN), 0)


def query_words(query: Column | str) -> Column:
    """Query split at single spaces after trimming; empty words stay in place.

    Keeping the empty words keeps every word's position; callers drop them.
    """
    return F.split(trim_control(query), " ")


def namespace_prefix(name: Column | str) -> Column:
    """Text before the first ':' of a title, or null when it has none."""
    c = _col(name)
    return F.when(F.instr(c, ":") > 0, F.substring_index(c, ":", 1))


def plain_name(text: Column) -> Column:
    """Page name in a link or title: without label and section, '_' as a space."""
    name = F.substring_index(F.substring_index(text, "|", 1), "#", 1)
    return trim_control(F.replace(name, F.lit("_"), F.lit(" ")))


def canonical_name(name: Column, aliases: Column) -> Column:
    """``plain_name`` as the page itself is called: a listed namespace prefix in
    its canonical form, any other name with a capital first letter.

    ``aliases`` is a map from prefix to canonical prefix.
    """
    prefix = F.substring_index(name, ":", 1)
    canonical = F.when(F.instr(name, ":") > 0, F.try_element_at(aliases, prefix))
    capital = F.concat(F.upper(F.substr(name, F.lit(1), F.lit(1))), F.substr(name, F.lit(2)))
    return F.coalesce(F.concat(canonical, F.substr(name, F.length(prefix) + 1)), capital)


def page_names(texts: Column, aliases: Column) -> Column:
    """Names that an array of link texts leads to, in order; empty ones go."""
    names = F.transform(F.transform(texts, plain_name), lambda n: canonical_name(n, aliases))
    return F.filter(names, lambda n: n != F.lit(""))
