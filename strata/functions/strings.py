"""String column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def squish(col: str | Column) -> Column:
    """Trim and turn every inner run of white space into one space."""
    return F.trim(F.regexp_replace(_c(col), r"\s+", " "))


def name_case(col: str | Column) -> Column:
    """Trimmed, single-spaced, each word with an upper-case first letter and lower-case rest."""
    return F.initcap(F.lower(squish(col)))


def split_part(col: str | Column, sep: str, n: int) -> Column:
    """The n-th part (1-based, negative from the end) split on a literal separator."""
    return F.split_part(_c(col), F.lit(sep), F.lit(n))


def position(needle: str | Column, haystack: str | Column) -> Column:
    """1-based position of the first occurrence, 0 when absent, NULL when either is NULL."""
    return F.locate(needle, _c(haystack)) if isinstance(needle, str) else F.instr(_c(haystack), needle)


def right(col: str | Column, n: int) -> Column:
    return F.right(_c(col), F.lit(n))


def split_path(col: str | Column) -> tuple[Column, Column]:
    """(directory, file name) of a '/'-separated path; the directory is empty when the path has none."""
    c = _c(col)
    return F.regexp_extract(c, r"(?s)^(.*)/", 1), F.regexp_extract(c, r"([^/]*)$", 1)


def strip_tags(col: str | Column) -> Column:
    """Remove every '<...>' run that does not cross a line break; entities and script text stay."""
    return F.regexp_replace(_c(col), r"(?d)<.*?>", "")


def word_count(col: str | Column) -> Column:
    """Number of white-space separated tokens; 0 for NULL or empty text."""
    return F.coalesce(F.regexp_count(_c(col), F.lit(r"(?U)\S+")), F.lit(0)).cast("int")
