"""Scalar column helpers: times, units, labels, titles and lists.

All of them are plain Spark expressions, so they stay inside whole-stage
code generation and need no Python at run time.  Date and text conversions of
epoch seconds use integer arithmetic, so the session time zone never changes
their result.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Names of the six emotion labels, by label number.
EMOTION_NAMES = {0: "sadness", 1: "joy", 2: "love", 3: "anger", 4: "fear", 5: "surprise"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(c) -> Column:
    """Epoch seconds -> timestamp (an instant; display follows the session zone)."""
    return F.timestamp_seconds(_col(c))


def timestamp_to_epoch(c) -> Column:
    """Timestamp -> whole epoch seconds."""
    return F.unix_seconds(_col(c))


def epoch_to_utc_date(c) -> Column:
    """Epoch seconds -> the UTC calendar date, whatever the session zone."""
    return F.date_from_unix_date(F.floor(_col(c) / SECONDS_PER_DAY).cast("int"))


def timestamp_to_utc_date(c) -> Column:
    """Timestamp -> its UTC calendar date, whatever the session zone."""
    return epoch_to_utc_date(F.unix_seconds(_col(c)))


def date_key(c) -> Column:
    """Epoch seconds -> eight-digit UTC folder key ``yyyyMMdd``."""
    return F.date_format(epoch_to_utc_date(c), "yyyyMMdd")


def epoch_to_iso(c) -> Column:
    """Epoch seconds -> ``yyyy-MM-ddTHH:mm:ss`` in UTC, without an offset."""
    s = _col(c)
    secs = F.pmod(s, F.lit(SECONDS_PER_DAY))

    def two(x):
        return F.lpad(x.cast("string"), 2, "0")

    return F.when(
        s.isNotNull(),
        F.concat(
            F.date_format(epoch_to_utc_date(s), "yyyy-MM-dd"),
            F.lit("T"),
            two(F.floor(secs / 3600)),
            F.lit(":"),
            two(F.floor(F.pmod(secs, F.lit(3600)) / 60)),
            F.lit(":"),
            two(F.pmod(secs, F.lit(60))),
        ),
    )


def parse_iso_instant(c) -> Column:
    """ISO-8601 UTC text such as ``2025-03-04T10:22:00.000Z`` -> timestamp.

    Malformed or impossible text (``n/a``, ``2025-02-30T...``) gives NULL.
    """
    s = _col(c)
    return F.coalesce(
        F.try_to_timestamp(s, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")),
        F.try_to_timestamp(s, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
    )


def kelvin_to_celsius(c, threshold: float = 100.0) -> Column:
    """Readings above ``threshold`` are taken as kelvin and lose 273.15."""
    x = _col(c)
    return F.when(x > threshold, x - F.lit(273.15)).otherwise(x)


def decode_labels(c, names: dict[int, str] | None = None) -> Column:
    """Numeric label -> name; other numbers are kept as decimal text, NULL stays NULL."""
    names = EMOTION_NAMES if names is None else names
    x = _col(c)
    expr = F.when(x.isNull(), F.lit(None).cast("string"))
    for k in sorted(names):
        expr = expr.when(x == k, F.lit(names[k]))
    return expr.otherwise(x.cast("string"))


def strip_parenthetical(c) -> Column:
    """Delete from the first '(' to the last ')' (greedy), then trim blanks and tabs.

    ``Alpha (Beta) Gamma (1999)`` -> ``Alpha``.  Without a ')' after the first
    '(' the text is only trimmed.
    """
    cut = F.regexp_replace(_col(c), r"(?s)\(.*\)", "")
    return F.regexp_replace(cut, r"^\s+|\s+$", "")


def split_list(c, sep: str = "|") -> Column:
    """Text -> array on a literal separator, order, case and blanks kept."""
    return F.split(_col(c), re.escape(sep), -1)


def join_tokens(c, sep: str = " ") -> Column:
    """Array of strings -> one string joined by ``sep``."""
    return F.array_join(_col(c), sep)
