"""Line splitting and tokenization as JVM-side column expressions.

Word jobs look alike but differ in how they cut a line into tokens. Every rule is one
function returning an ``array<string>`` column, so batch jobs and streaming jobs share
them and everything stays inside whole-stage code generation (no Python per row).

Modes
-----
``space``       maximal runs of characters other than U+0020; no empty tokens
``whitespace``  maximal runs of characters outside a given set of blanks; no empty tokens
``single``      split at every single space; leading and inner empty tokens kept, trailing
                ones dropped; an empty line gives one empty token, a line of spaces none
``escaped``     split at every space not escaped by a backslash; the backslash and the
                character it escapes stay in the token; trailing empty tokens dropped, so an
                empty line gives none
``keep_empty``  split at every single space and keep every empty token
``terms``       ASCII letter/digit/underscore runs, lower-cased, filtered (``tidepool.functions.text``)
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that end a token in the whitespace modes.
BLANKS_SPACE_TAB_FF_VT = " \t\f\u000b"
BLANKS_WITH_CR = " \t\r\f\u000b"
BLANKS_WITH_CR_LF = " \t\r\n\f\u000b"

# One token of the escaped mode followed by its separator. \G anchors each match at the
# end of the previous one, so a scan never restarts inside a token and an escaped space
# is never taken for a separator; (?!\z) stops the scan at the end of the line, so the
# only empty tokens are those between separators. Possessive quantifiers consume whole
# runs without backtracking, which keeps very long lines from exhausting the regex
# engine's stack.
_ESCAPED_TOKEN = r"(?s)\G(?!\z)((?:[^\\ ]++|\\.|\\\z)*+)(?: |\z)"

# One line followed by its terminator, anchored in the same way.
_LINE = r"\G(?!\z)([^\r\n]*+)(?:\r\n|\r|\n|\z)"


def _empty() -> Column:
    return F.array().cast("array<string>")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_trailing_empty(tokens: Column) -> Column:
    """Remove the run of empty strings at the end of an array (leading/inner ones stay)."""
    from_end = F.array_position(F.reverse(F.transform(tokens, lambda t: t != "")), True)
    return F.when(from_end == 0, _empty()).otherwise(F.slice(tokens, 1, F.size(tokens) - from_end + 1))


def split_lines(text: Column | str) -> Column:
    """Split a text into lines at LF, CRLF or CR.

    Terminators belong to no line and a final terminator starts no extra line, so an
    empty text has no lines and ``"a\\n"`` has one.
    """
    # One expression that names the text once: inside explode Spark works out each mention anew.
    return F.regexp_extract_all(_col(text), F.lit(_LINE), 1)


def decode_utf8(contents: Column | str) -> Column:
    """Binary file contents as a UTF-8 string."""
    return F.decode(_col(contents), "UTF-8")


def space_tokens(line: Column | str) -> Column:
    """Maximal runs of characters other than the space U+0020."""
    return F.regexp_extract_all(_col(line), F.lit("[^ ]+"), 0)


def whitespace_tokens(line: Column | str, blanks: str = BLANKS_SPACE_TAB_FF_VT) -> Column:
    """Maximal runs of characters not in ``blanks``."""
    escaped = "".join("\\u%04x" % ord(ch) for ch in blanks)
    return F.regexp_extract_all(_col(line), F.lit(f"[^{escaped}]+"), 0)


def single_space_tokens(line: Column | str) -> Column:
    """Split at every single space; trailing empty tokens dropped; '' gives ['']."""
    line = _col(line)
    stripped = F.rtrim(line)
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(stripped == "", _empty())
        .otherwise(F.split(stripped, " ", -1))
    )


def escaped_tokens(line: Column | str) -> Column:
    """Split at spaces not escaped by a backslash; trailing empty tokens dropped."""
    line = _col(line)
    found = F.regexp_extract_all(line, F.lit(_ESCAPED_TOKEN), 1)
    # Only a line ending in a space can leave empty tokens at the end; one branch runs.
    escaped = F.when(line.endswith(" "), drop_trailing_empty(found)).otherwise(found)
    # Without a backslash every space separates: a plain split of the line without its
    # trailing spaces gives the same tokens at a fraction of the cost.
    stripped = F.rtrim(line)
    plain = F.when(stripped == "", _empty()).otherwise(F.split(stripped, " ", -1))
    return F.when(line.contains("\\"), escaped).otherwise(plain)


def keep_empty_tokens(line: Column | str) -> Column:
    """Split at every single space, keeping every empty token ('' gives [''])."""
    return F.split(_col(line), " ", -1)


def tokens(line: Column | str, mode: str) -> Column:
    """Dispatch on a tokenization mode name (see the module docstring)."""
    if mode == "space":
        return space_tokens(line)
    if mode == "whitespace":
        return whitespace_tokens(line)
    if mode == "single":
        return single_space_tokens(line)
    if mode == "escaped":
        return escaped_tokens(line)
    if mode == "keep_empty":
        return keep_empty_tokens(line)
    raise ValueError(f"unknown tokenization mode: {mode}")


def split_fields(line: Column | str, sep: str) -> Column:
    """Split at every ``sep`` and drop trailing empty fields (leading/inner ones stay)."""
    line = _col(line)
    stripped = F.regexp_replace(line, "(?:" + _regex_quote(sep) + r")+\z", "")
    return F.split(stripped, _regex_quote(sep), -1)


def split_all_fields(line: Column | str, sep: str) -> Column:
    """Split at every ``sep``, keeping every field, empty ones included."""
    return F.split(_col(line), _regex_quote(sep), -1)


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in text)
