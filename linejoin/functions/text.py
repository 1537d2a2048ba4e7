"""Column expressions for reading delimited text lines.

Every helper returns a ``Column`` built from Spark's own built-in functions, so
parsing runs inside whole-stage code generation on the executors and never goes
through Python row by row.

Two field rules exist because the two jobs read text differently:

* the left join job splits a line into *tokens*: maximal runs of characters
  other than space, tab, line feed, carriage return and form feed;
* the inner join job splits a line into *fields*: the pieces between single
  spaces, with trailing empty pieces removed, so a doubled space yields an
  empty field and a tab is ordinary data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate tokens: space, tab, line feed, carriage return, form feed.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"

# An int field: an optional sign followed by ASCII digits only (leading zeros allowed).
INT_PATTERN = r"\A[+-]?[0-9]+\z"

# A day as yyyyMMdd, yyyy-MM-dd or yyyy/MM/dd in ASCII digits, of the years 0001 to 9999.
DAY_PATTERN = r"\A(?!0000)([0-9]{4})([-/]?)([0-9]{2})\2([0-9]{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_tokens(line: Column | str) -> Column:
    """Array of the maximal non-whitespace runs of ``line``."""
    return F.regexp_extract_all(_col(line), F.lit(TOKEN_PATTERN), F.lit(0))


def space_fields(line: Column | str) -> Column:
    """Array of the pieces between single spaces, trailing empty pieces removed.

    A line of only spaces has no fields at all (an empty array).
    """
    trimmed = F.rtrim(_col(line))
    return F.when(trimmed == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ", -1)
    )


def is_int32(token: Column | str) -> Column:
    """True when ``token`` is an optional sign and ASCII digits within int32.

    Null tokens are not ints. Non-ASCII digits, decimals and values outside
    the int32 range are rejected.
    """
    t = _col(token)
    return F.coalesce(t.rlike(INT_PATTERN) & t.try_cast("int").isNotNull(), F.lit(False))


def int32_or_null(token: Column | str) -> Column:
    """The int value of ``token`` if :func:`is_int32` holds, else null."""
    t = _col(token)
    return F.when(t.rlike(INT_PATTERN), t.try_cast("int"))


def day_or_null(token: Column | str) -> Column:
    """The date that ``token`` names in one of three spellings, null if it names none."""
    t = _col(token)
    return F.when(t.rlike(DAY_PATTERN), F.regexp_replace(t, DAY_PATTERN, "$1-$3-$4").try_cast("date"))


def month_of(day: Column | str) -> Column:
    """The month of a date as ``yyyy-MM`` text."""
    return F.substring(_col(day).cast("string"), 1, 7)


def plain_int_text(value: Column | str) -> Column:
    """Plain decimal text of an int: no plus sign, no leading zeros."""
    return _col(value).cast("string")


def file_name(path: Column | str) -> Column:
    """The part of a path after its last ``/``; the whole path if it has none."""
    return F.substring_index(_col(path), "/", -1)


def file_stem(path: Column | str) -> Column:
    """A file's name up to, not including, its first ``.``."""
    return F.substring_index(file_name(path), ".", 1)


def text_or_token(value: Column | str, token: str = "NULL") -> Column:
    """Render a value as text, with ``token`` standing for null."""
    return F.coalesce(_col(value).cast("string"), F.lit(token))
