"""Quality rules for texts, run as a short-circuit cascade of column expressions."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.columns import bound

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 3


def text_words(text: Column) -> Column:
    """Words between runs of ASCII white space; null texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def repeated_words(words: Column) -> Column:
    """Words that lie in three-word windows found at least twice in the text.

    Windows are compared by 64-bit hashes. Sorting them brings equal ones together, so the
    time does not depend on how often they repeat.
    """

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = bound(ordered, lambda o: F.filter(o, lambda x, i: (
            (F.get(o, i - 1).h == x.h) | F.coalesce(F.get(o, i + 1).h == x.h, F.lit(False)))))
        places = F.sort_array(F.transform(twice, lambda x: x.i))
        return bound(places, lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW)))), F.lit(0), lambda a, x: a + x))

    windows = lambda w: F.when(F.size(w) >= WINDOW, F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - WINDOW + 1, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))))
    return F.coalesce(bound(bound(words, windows), lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h))), F.lit(0))


def repeated_lines_count(text: Column) -> Column:
    """Lines with a word that are equal to an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return F.coalesce(bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))), F.lit(0))


def symbol_count(text: Column) -> Column:
    """Characters among ``# * $ % & | < >``."""
    return F.coalesce(F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")), F.lit(0))


def _count(text: Column, pattern: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(pattern)), F.lit(0))


# Each rule is true for texts that it rejects.
RULES: dict[str, Callable[[Column], Column]] = {
    "too few words": lambda t: _count(t, r"[^\x20\x09-\x0D]++") < 50,
    "odd word length": lambda t: ~F.try_divide(F.length(F.regexp_replace(t, SPACE, "")), _count(t, r"[^\x20\x09-\x0D]++")).between(2.5, 14),
    "many symbols": lambda t: symbol_count(t) > 0.1 * _count(t, r"[^\x20\x09-\x0D]++"),
    "mostly capitals": lambda t: _count(t, r"\p{Lu}") > 0.5 * _count(t, r"\p{L}"),
    "few letters": lambda t: _count(t, r"\p{L}") < 0.6 * F.length(F.regexp_replace(t, SPACE, "")),
    "repeated lines": lambda t: repeated_lines_count(t) > 0.3 * F.size(F.split(t, "\n")),
    "repeated phrases": lambda t: 2 * repeated_words(text_words(t)) > F.size(text_words(t)),
}


def order_rules(documents: DataFrame, rules: dict[str, Callable[[Column], Column]] = RULES, sample_rows: int = 1000) -> list[str]:
    """Rule names by rejected rows per second, measured on at most ``sample_rows`` rows.

    The order decides only how soon a bad text is done with, never whether it is rejected.
    """
    sample = documents.select("text").limit(sample_rows).cache()
    sample.count()

    def gain(rule: Callable[[Column], Column]) -> float:
        start = time.perf_counter()
        rejected = sample.where(rule(F.col("text"))).count()
        return rejected / (time.perf_counter() - start)

    gains = {name: gain(rule) for name, rule in rules.items()}
    sample.unpersist()
    return sorted(rules, key=lambda name: (-gains[name], name))


def first_failed_rule(text: Column, order: list[str], rules: dict[str, Callable[[Column], Column]] = RULES) -> Column:
    """Name of the first rule in ``order`` that rejects the text, or null; later rules aren't run.

    Null and empty texts fail for want of words.
    """
    text = F.coalesce(text, F.lit(""))
    verdict = F.lit(None).cast("string")
    for name in reversed(order):
        verdict = F.when(rules[name](text), F.lit(name)).otherwise(verdict)
    return verdict
