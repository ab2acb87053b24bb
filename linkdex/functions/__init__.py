"""Column expressions shared by the operators."""

from linkdex.functions.text import (
    BODY,
    CLEAN_TITLE,
    LINK,
    MARKUP,
    RAW_TITLE,
    TOKEN,
    body,
    clean_links,
    clean_title,
    first_match,
    is_blank,
    literal_title,
    namespace_prefix,
    query_words,
    raw_links,
    raw_title,
    strip_markup,
    tokens,
    trim_control,
)
