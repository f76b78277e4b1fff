"""Column-level text functions: each takes and returns a Spark ``Column``.

They are built-in expressions only, so they run inside whole-stage code
generation. Whitespace always means the six characters space, tab, line feed,
carriage return, form feed and vertical tab, spelled out so no engine's idea of
``\\s`` changes the result.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from postsieve.functions.porter2 import stem

WHITESPACE = " \\t\\n\\r\\f\\x0B"
TOKEN_PATTERN = f"[^{WHITESPACE}]+"
URL_PATTERN = f"http[^{WHITESPACE}]*"
NON_LETTER_PATTERN = f"[^\\p{{L}}{WHITESPACE}]"
# The 32 ASCII punctuation characters.
ASCII_PUNCTUATION_PATTERN = "[!\"#$%&'()*+,\\-./:;<=>?@\\[\\\\\\]^_`{|}~]"
ASCII_DIGIT_PATTERN = "[0-9]"
NON_ASCII_PATTERN = "[^\\x00-\\x7F]"
# A leading repost marker: 'rt @handle:' and the whitespace after it.
REPOST_PREFIX_PATTERN = f"^rt @[^{WHITESPACE}]*?:[{WHITESPACE}]*"


def lowercase(c: Column) -> Column:
    return F.lower(c)


def strip_urls(c: Column) -> Column:
    """Delete every substring from 'http' up to the next whitespace, even mid-word."""
    return F.regexp_replace(c, URL_PATTERN, "")


def keep_letters(c: Column) -> Column:
    """Delete every character that is neither a Unicode letter nor whitespace."""
    return F.regexp_replace(c, NON_LETTER_PATTERN, "")


def strip_punctuation(c: Column) -> Column:
    """Delete the 32 ASCII punctuation characters; other symbols stay."""
    return F.regexp_replace(c, ASCII_PUNCTUATION_PATTERN, "")


def strip_digits(c: Column) -> Column:
    return F.regexp_replace(c, ASCII_DIGIT_PATTERN, "")


def collapse_whitespace(c: Column) -> Column:
    """Turn each whitespace run into one space, without trimming."""
    return F.regexp_replace(c, f"[{WHITESPACE}]+", " ")


def tokenize(c: Column) -> Column:
    """Split into maximal runs of non-whitespace; null text gives an empty list."""
    return F.coalesce(F.regexp_extract_all(c, F.lit(TOKEN_PATTERN), 0), F.array().cast("array<string>"))


def is_ascii(c: Column) -> Column:
    return ~c.rlike(NON_ASCII_PATTERN)


def char_length(c: Column) -> Column:
    """Length in Unicode code points."""
    return F.char_length(c)


def normalize_text(c: Column) -> Column:
    """Text for finding copies: lower-case, undo one repost prefix, collapse whitespace, trim.

    Empty results become null so they never group together.
    """
    lowered = F.lower(c)
    unprefixed = F.regexp_replace(lowered, REPOST_PREFIX_PATTERN, "")
    collapsed = F.regexp_replace(unprefixed, f"[{WHITESPACE}]+", " ")
    trimmed = F.regexp_replace(collapsed, "^ | $", "")
    return F.nullif(trimmed, F.lit(""))


def remove_words(tokens: Column, words: list[str]) -> Column:
    """Drop tokens equal to one of ``words``, keeping order and repeats of the rest."""
    if not words:
        return tokens
    # Spark looks each token up in a hash set; array_contains would compare it with every word.
    return F.filter(tokens, lambda t: ~t.isin(sorted(words)))


@F.pandas_udf(ArrayType(StringType()))
def stem_tokens(tokens: pd.Series) -> pd.Series:
    """Replace each token of each list by its Porter2 stem (cached per worker)."""
    return tokens.map(lambda ts: [stem(t) for t in ts] if ts is not None else None)


@F.pandas_udf(StringType())
def stem_word(words: pd.Series) -> pd.Series:
    """Porter2 stem of each word (cached per worker)."""
    return words.map(lambda w: stem(w) if w is not None else None)
