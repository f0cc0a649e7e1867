"""Helpers shared by the text operators: words, table sizes, column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII white space, which is also
# what bytes.split() separates.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_bytes(text: Column) -> Column:
    """A text as UTF-8 bytes; null becomes empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def total_bytes(df: DataFrame, text: str) -> int:
    """UTF-8 bytes of a text column over all rows."""
    return df.agg(F.sum(F.octet_length(text))).first()[0] or 0


def boxed(df: DataFrame) -> DataFrame:
    """All columns inside one struct ``row``, so that added names never clash; ``row.*`` unpacks it."""
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"))
