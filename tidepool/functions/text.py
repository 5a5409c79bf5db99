"""Tokenizing expressions shared by the text, log and word-count jobs.

The splitting rule is the JVM ``String.split`` rule the line-oriented jobs are
defined by: every single separator splits, so adjacent separators give empty
tokens; trailing empty tokens are dropped; a value made only of separators
gives no token; an empty value gives one empty token.  Spark's ``split`` keeps
trailing empty tokens, so the trailing separators are stripped first.
All of it stays in JVM expressions (no Python UDF), inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = " "
# Java regex class for one white-space character: space, tab, line feed,
# vertical tab, form feed, carriage return.
WHITESPACE = r"\s"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_exact(value: Column | str, separator: str = SPACE) -> Column:
    """Array of tokens of ``value`` split at every single ``separator``.

    ``separator`` is a regular expression matching exactly one separator
    character (a literal space by default, ``WHITESPACE`` for any white space).
    Null in, null out.
    """
    v = _col(value)
    # \z is the absolute end: Java's $ would also match before a final "\r".
    trimmed = F.rtrim(v) if separator == SPACE else F.regexp_replace(v, f"(?:{separator})+\\z", "")
    return (F.when(v.isNull(), F.lit(None))
            .when(v == F.lit(""), F.array(F.lit("")))
            .when(trimmed == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, separator, -1)))


def field(tokens: Column, index: int) -> Column:
    """0-based field of a token array, null when the array is shorter."""
    return F.get(tokens, index)


def is_digits(value: Column, min_len: int = 1, max_len: int = 18) -> Column:
    """True when ``value`` is ``min_len``..``max_len`` ASCII digits and nothing else."""
    return F.coalesce(value.rlike(f"^[0-9]{{{min_len},{max_len}}}\\z"), F.lit(False))
