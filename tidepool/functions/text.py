"""Term extraction for the document jobs (term counts, document frequency, TF-IDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stop words removed from document terms (all lower case; terms are lowered first).
STOP_WORDS = (
    "a about an and are as at be by com de en for from how in is it la of on or "
    "that the this to was what when where who will with www"
).split()

# A word run: ASCII letters, digits and underscore. Any other character, accented
# letters included, ends a run.
WORD_RUN = "[A-Za-z0-9_]+"

# A kept term starts with a letter and has no underscore.
KEPT_TERM = r"^[a-z][a-z0-9]*\z"


def word_runs(text: Column) -> Column:
    """All ASCII word runs of a text, lower-cased after matching."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD_RUN), 0), lambda t: F.lower(t))


def kept_terms(text: Column, stop_words: list[str] | tuple[str, ...] = tuple(STOP_WORDS)) -> Column:
    """Lower-cased word runs that start with a letter, have no underscore and are not stop words."""
    stops = F.array(*[F.lit(w) for w in stop_words]) if stop_words else F.array().cast("array<string>")
    return F.filter(word_runs(text), lambda t: t.rlike(KEPT_TERM) & ~F.array_contains(stops, t))


# Stop words of the English analysis (the common English stop set of search analyzers).
ENGLISH_STOP_WORDS = (
    "a an and are as at be but by for if in into is it no not of on or such that the their "
    "then there these they this to was will with"
).split()

# A word of the English analysis: letters and digits, with inner apostrophes kept.
ANALYZED_WORD = r"[\p{L}\p{N}]+(?:['\u2019][\p{L}\p{N}]+)*"


def analyzed_words(text: Column) -> Column:
    """Words for the English analysis: possessive ``'s`` removed, lower-cased, stop words dropped."""
    runs = F.regexp_extract_all(text, F.lit(ANALYZED_WORD), 0)
    cleaned = F.transform(runs, lambda t: F.lower(F.regexp_replace(t, "['\u2019][sS]\\z", "")))
    stops = F.array(*[F.lit(w) for w in ENGLISH_STOP_WORDS])
    return F.filter(cleaned, lambda t: (t != "") & ~F.array_contains(stops, t))
