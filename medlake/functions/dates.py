"""Reading dates and times out of free text, strictly and without errors.

ANSI mode makes ``to_date`` raise on bad text, so every parser here checks the
shape with a regular expression and then uses ``try_to_date`` /
``try_to_timestamp``, which give NULL for impossible calendar dates.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expression for any white-space character, ASCII or Unicode.
_WS = r"(?U)\s"


def strip_all_space(col: Column) -> Column:
    """Remove every white-space character anywhere in the text."""
    return F.regexp_replace(col, _WS, "")


def trim_space(col: Column) -> Column:
    """Remove leading and trailing white space (tabs and line breaks too)."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def _pattern_regex(fmt: str) -> str:
    """Anchored regex for the digit layout of a datetime pattern."""
    out, i = [], 0
    while i < len(fmt):
        ch = fmt[i]
        j = i
        while j < len(fmt) and fmt[j] == ch:
            j += 1
        run = j - i
        out.append(f"[0-9]{{{run}}}" if ch in "yMdHms" else re.escape(fmt[i:j]))
        i = j
    return "^" + "".join(out) + "$"


def strict_date(text: Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Date named by ``text`` when it has exactly the digit layout of ``fmt``
    and is a real calendar date; NULL otherwise."""
    return F.when(text.rlike(_pattern_regex(fmt)), F.try_to_date(text, fmt))


def clean_iso_date(text: Column) -> Column:
    """Strip all white space, then read strict ``yyyy-MM-dd``."""
    return strict_date(strip_all_space(text))


def trimmed_iso_date(text: Column) -> Column:
    """Trim surrounding white space, then read strict ``yyyy-MM-dd``."""
    return strict_date(trim_space(text))


def first_matching_date(text: Column, formats) -> Column:
    """Date from the first of ``formats`` that the trimmed text matches in full."""
    trimmed = trim_space(text)
    return F.coalesce(*[strict_date(trimmed, f) for f in formats])


def utc_timestamp(text: Column) -> Column:
    """Instant named by ``yyyy-MM-dd HH:mm:ss[.fraction]`` read as UTC,
    whatever the session time zone; NULL when unreadable."""
    return F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX"))


def strict_timestamp(text: Column) -> Column:
    """UTC timestamp from ``yyyy-MM-dd HH:mm:ss`` (or a ``T`` separator), with
    an optional fraction of a second (cut to microseconds); NULL for anything else."""
    shape = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"
    micros = F.regexp_replace(F.regexp_replace(text, "T", " "), r"(\.[0-9]{6})[0-9]+$", "$1")
    return F.when(text.rlike(shape), utc_timestamp(micros))


def is_leap_year(year: Column) -> Column:
    """Gregorian rule: divisible by 4 and not by 100, or divisible by 400."""
    return ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
