"""Column expressions for staged text.

Every cell of an input batch arrives as text. These helpers keep that text
JVM-side (built-in expressions only) while deciding what it means: blank,
missing, an integer id, a calendar date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed at both ends of a value: the Unicode White_Space set
# (``\s`` under the UNICODE_CHARACTER_CLASS flag) plus the four information
# separators U+001C..U+001F, which Python's ``str.strip()`` also removes.
_WS = r"[\s\x{1c}-\x{1f}]"
_STRIP_PATTERN = rf"(?U)\A{_WS}+|{_WS}+\z"

# Spreadsheet marker that counts as a missing value in required posts columns.
NA_MARKER = "#N/A"

# Name given to a workout whose name is blank.
DEFAULT_EVENT_NAME = "Imported Event"

# One or more ASCII digits and nothing else.
_DIGITS = r"\A[0-9]+\z"
# A date written YYYY-MM-DD.
_DATE_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text(c: str | Column) -> Column:
    """The cell as text, NULL read as ''."""
    return F.coalesce(col_of(c).cast("string"), F.lit(""))


def strip(c: str | Column) -> Column:
    """Remove Unicode white space at both ends (like Python's ``str.strip``)."""
    return F.regexp_replace(col_of(c), _STRIP_PATTERN, "")


def is_blank(c: str | Column) -> Column:
    """True when the value is NULL, '' or only white space."""
    return strip(text(c)) == F.lit("")


def is_missing_required(c: str | Column) -> Column:
    """Blank or the ``#N/A`` marker once stripped."""
    s = strip(text(c))
    return (s == F.lit("")) | (s == F.lit(NA_MARKER))


def is_digits(c: str | Column) -> Column:
    """The value is one or more ASCII digits, nothing else."""
    return F.coalesce(col_of(c).rlike(_DIGITS), F.lit(False))


def parse_id(c: str | Column, stripped: bool = True) -> Column:
    """Integer value of ASCII-digit text that fits a bigint, else NULL.

    With ``stripped`` the text is stripped of white space first, so
    ``' 030017 '`` reads as 30017. Signs, decimals and spaces inside fail.
    """
    s = strip(text(c)) if stripped else text(c)
    return F.when(is_digits(s), s.try_cast("bigint"))


def parse_date(c: str | Column) -> Column:
    """Calendar date of stripped ``YYYY-MM-DD`` text, else NULL."""
    s = strip(text(c))
    return F.when(s.rlike(_DATE_SHAPE), F.try_to_date(s, "yyyy-MM-dd"))


def nullif_empty(c: str | Column) -> Column:
    """'' becomes NULL; other values pass unchanged."""
    return F.nullif(col_of(c), F.lit(""))


def is_empty_cell(c: str | Column) -> Column:
    """True for '' or NULL, no stripping."""
    return F.coalesce(col_of(c), F.lit("")) == F.lit("")


def preview(c: str | Column, width: int = 100) -> Column:
    """First ``width`` characters, with '...' appended only when longer."""
    s = text(c)
    return F.when(F.char_length(s) > width, F.concat(F.substring(s, 1, width), F.lit("..."))).otherwise(s)
