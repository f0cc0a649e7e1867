"""Text helpers: word splitting, tokens and terms, as Spark regular expressions.

Tokens follow one rule everywhere: a maximal run of Unicode letters, digits or
underscore is a word token, and every other non-space character is a token of
its own.  Terms (for counting) are word runs of two or more such characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{N}_]"
TOKEN_PATTERN = WORD + r"+|[^\s\p{L}\p{N}_]"
WORD_PATTERN = WORD + r"+"
TERM_PATTERN = WORD + r"{2,}"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_words(c) -> Column:
    """Split on runs of white space, dropping the empty pieces at either end."""
    return F.filter(F.split(_col(c), r"\s+", -1), lambda w: w != "")


def remove_words(c, words: Column) -> Column:
    """Drop white-space separated words whose lower-case form is in ``words``.

    The remaining words keep their case and are joined with single spaces; a
    word with punctuation attached (``the,``) is a different word and stays.
    """
    kept = F.filter(split_words(c), lambda w: ~F.array_contains(words, F.lower(w)))
    return F.array_join(kept, " ")


def tokenize(c) -> Column:
    """Word and punctuation tokens in order, case kept; NULL gives NULL."""
    return F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), 0)


def word_tokens(c) -> Column:
    """Maximal word runs of the lower-cased text (letters, digits, underscore)."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(WORD_PATTERN), 0)


def terms(c) -> Column:
    """Counting terms: word runs of two or more characters in the lower-cased text."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(TERM_PATTERN), 0)
