"""Tokenizers and line splitting equal plain-Python definitions on random text."""

from __future__ import annotations

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidepool.functions import tokens as tk
from tests.test_text_reports import py_escaped, py_lines, py_single

ALPHABET = st.sampled_from(list("ab \\\t\r\n\f\u000bé,"))
LINES = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=25)


def py_runs(line: str, blanks: str) -> list[str]:
    return [t for t in re.split("[" + re.escape(blanks) + "]+", line) if t]


def py_fields(line: str, sep: str) -> list[str]:
    out = line.split(sep)
    while len(out) > 1 and out[-1] == "":
        out.pop()
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=LINES)
def test_line_tokenizers(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    rows = df.select(
        "line",
        tk.space_tokens("line").alias("space"),
        tk.whitespace_tokens("line").alias("ws"),
        tk.whitespace_tokens("line", tk.BLANKS_WITH_CR_LF).alias("ws_all"),
        tk.single_space_tokens("line").alias("single"),
        tk.escaped_tokens("line").alias("escaped"),
        tk.keep_empty_tokens("line").alias("keep"),
        tk.split_fields("line", ",").alias("fields"),
    ).collect()
    for r in rows:
        assert r.space == [t for t in r.line.split(" ") if t]
        assert r.ws == py_runs(r.line, tk.BLANKS_SPACE_TAB_FF_VT)
        assert r.ws_all == py_runs(r.line, tk.BLANKS_WITH_CR_LF)
        assert r.single == py_single(r.line)
        assert r.escaped == py_escaped(r.line)
        assert r.keep == r.line.split(" ")
        assert r.fields == py_fields(r.line, ",")


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=15))
def test_split_lines_matches_python(spark, texts):
    df = spark.createDataFrame([(t.encode("utf-8"),) for t in texts], "contents binary")
    got = [r.lines for r in df.select(tk.split_lines(tk.decode_utf8("contents")).alias("lines")).collect()]
    assert got == [py_lines(t.encode("utf-8")) for t in texts]


def test_mode_names(spark):
    df = spark.createDataFrame([(" a\\ b  c ",)], "line string")
    got = {mode: df.select(tk.tokens("line", mode).alias("t")).first().t
           for mode in ("space", "whitespace", "single", "escaped", "keep_empty")}
    assert got == {
        "space": ["a\\", "b", "c"],
        "whitespace": ["a\\", "b", "c"],
        "single": ["", "a\\", "b", "", "c"],
        "escaped": ["", "a\\ b", "", "c"],
        "keep_empty": ["", "a\\", "b", "", "c", ""],
    }
    with pytest.raises(ValueError):
        tk.tokens("line", "nope")
