"""Text helpers: tidying names and rendering figures for display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_blanks(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def tidy_spaces(c: Column | str) -> Column:
    """Trim white space at both ends and collapse inner runs to one space."""
    return F.regexp_replace(trim_blanks(c), r"\s+", " ")


def format_thousands(c: Column | str) -> Column:
    """Integer with '.' between groups of three digits: 1234567 -> '1.234.567'."""
    return F.translate(F.format_number(_col(c).cast("decimal(38,0)"), 0), ",", ".")


def format_rate_text(c: Column | str) -> Column:
    """Percentage with one decimal and '%', an exact tie going to the even digit.

    ``format_number`` rounds the exact binary value half to even, like
    Python's ``f'{x:.1f}'`` (74.25 -> '74.2'); the grouping commas it adds
    are removed.  A missing value renders as 'nan%'.
    """
    c = _col(c)
    text = F.regexp_replace(F.format_number(c, 1), ",", "")
    return F.when(c.isNull() | F.isnan(c), F.lit("nan%")).otherwise(F.concat(text, F.lit("%")))


def format_timestamp(c: Column | str, iso: bool = False) -> Column:
    """Render a time to the second, or in ISO 8601 with microseconds."""
    pattern = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS" if iso else "yyyy-MM-dd HH:mm:ss"
    return F.date_format(_col(c), pattern)
