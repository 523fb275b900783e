"""Tokenising and measuring text with built-in string functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of non-white-space characters (Unicode white space).
WORD = r"(?U)\S+"
# Runs of Unicode letters.
LETTERS = r"\p{L}+"


def lines_of(text: Column) -> Column:
    """The text split at every line feed."""
    return F.split(text, "\n", -1)


def space_tokens(line: Column) -> Column:
    """The line split at every single space; runs and edges give empty tokens."""
    return F.split(line, " ", -1)


def words(text: Column) -> Column:
    """Maximal runs of non-white-space characters, in text order."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def letter_words(text: Column) -> Column:
    """Maximal runs of letters, lower-cased, in text order."""
    return F.transform(F.regexp_extract_all(text, F.lit(LETTERS), 0), F.lower)


def count_chars_in(text: Column, chars: str) -> Column:
    """How many characters of ``text`` are in ``chars``."""
    return (F.length(text) - F.length(F.translate(text, chars, ""))).cast("bigint")


def sorted_letters(word: Column) -> Column:
    """The word's characters sorted by code point."""
    return F.array_join(F.array_sort(F.split(word, "")), "")
