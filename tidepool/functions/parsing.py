"""Strict value tests for raw delimited text.

Patterns end with ``\\z`` rather than ``$``: Java's ``$`` also matches before a final line
terminator, which would let ``"12\\r"`` pass as an integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER = r"^-?[0-9]+\z"
BLANK = r"^[ \t\n\r\f\u000b]*\z"


def is_integer(c: Column) -> Column:
    return F.coalesce(c.rlike(INTEGER), F.lit(False))


def is_blank(c: Column) -> Column:
    return F.coalesce(c.rlike(BLANK), F.lit(True))


def strip_white(c: Column) -> Column:
    """Remove surrounding white space (space, tab, CR, LF, form feed, vertical tab)."""
    return F.regexp_replace(c, r"^[ \t\n\r\f\u000b]+|[ \t\n\r\f\u000b]+\z", "")


def drop_trailing_cr(c: Column) -> Column:
    """Drop one carriage return at the end of a line."""
    return F.regexp_replace(c, r"\r\z", "")


def quoted_fields(line: Column) -> Column:
    """The comma fields of a line; a field in double quotes may hold commas, and quotes written twice."""
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(r',("(?:[^"]|"")*+"(?=,|\z)|[^,]*+)'), F.lit(1))
    quoted = lambda x: F.replace(F.substr(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))
    return F.transform(found, lambda x: F.when(x.rlike(r'(?s)^".*"\z'), quoted(x)).otherwise(x))


def escape_line_ends(c: Column) -> Column:
    """A text as one line: CR, LF and backslash become ``\\r``, ``\\n`` and ``\\\\``."""
    for plain, escaped in (("\\", "\\\\"), ("\r", "\\r"), ("\n", "\\n")):
        c = F.replace(c, F.lit(plain), F.lit(escaped))
    return c


def restore_line_ends(c: Column) -> Column:
    """The text that ``escape_line_ends`` was given."""
    between = F.transform(F.split(c, r"\\\\", -1), lambda x: F.replace(
        F.replace(x, F.lit("\\r"), F.lit("\r")), F.lit("\\n"), F.lit("\n")))
    return F.array_join(between, "\\")
