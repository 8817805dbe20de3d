"""Text and log jobs against SQL statements and plain-Python counts."""

from __future__ import annotations

import collections
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidepool.functions import tokens as tk
from tidepool.operators import text as ops
from tidepool.plans import text_reports as tr
from tests.conftest import duck_rows, odd_dir, same_rows, tables_dir

CASES = [
    (tr.word_count, tr.WORD_COUNT_SQL),
    (tr.word_count_single_space_split, tr.WORD_COUNT_SINGLE_SPACE_SPLIT_SQL),
    (tr.words_by_frequency, tr.WORDS_BY_FREQUENCY_SQL),
    (tr.log_word_frequency, tr.LOG_WORD_FREQUENCY_SQL),
    (tr.log_search, tr.LOG_SEARCH_SQL),
    (tr.log_search_once, tr.LOG_SEARCH_ONCE_SQL),
    (tr.inverted_index_postings, tr.INVERTED_INDEX_POSTINGS_SQL),
    (tr.inverted_index, tr.INVERTED_INDEX_SQL),
    (tr.inverted_index_chunks, tr.INVERTED_INDEX_CHUNKS_SQL),
    (tr.term_document_counts, tr.TERM_DOCUMENT_COUNTS_SQL),
    (tr.document_term_totals, tr.DOCUMENT_TERM_TOTALS_SQL),
    (tr.document_frequency, tr.DOCUMENT_FREQUENCY_SQL),
    (tr.tf_idf_scores, tr.TF_IDF_SCORES_SQL),
    (tr.document_keywords, tr.DOCUMENT_KEYWORDS_SQL),
    (tr.log_error_records, tr.LOG_ERROR_RECORDS_SQL),
    (tr.log_error_kinds, tr.LOG_ERROR_KINDS_SQL),
]


@pytest.mark.parametrize("folder", [tables_dir("sf0.01"), odd_dir()], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, folder):
    same_rows(job(spark, folder).collect(), duck_rows(sql, folder))


def py_lines(data: bytes) -> list[str]:
    text = data.decode("utf-8", errors="replace")
    if text == "":
        return []
    parts = re.split(r"\r\n|\r|\n", text)
    if text.endswith(("\r", "\n")):
        parts = parts[:-1]
    return parts


def py_escaped(line: str) -> list[str]:
    out, cur, i = [], [], 0
    while i < len(line):
        ch = line[i]
        if ch == "\\":
            cur.append(line[i : i + 2])
            i += 2
            continue
        if ch == " ":
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        i += 1
    out.append("".join(cur))
    while out and out[-1] == "":
        out.pop()
    return out


def py_single(line: str) -> list[str]:
    if line == "":
        return [""]
    out = line.split(" ")
    while out and out[-1] == "":
        out.pop()
    return out


@pytest.mark.parametrize("folder", [tables_dir("sf0.01"), odd_dir()], ids=["sf0.01", "odd"])
def test_escaped_counts_match_python(spark, folder):
    files = spark.read.parquet(f"{folder}/corpus_files.parquet").collect()
    expected = collections.Counter(t for f in files for ln in py_lines(f.contents) for t in py_escaped(ln))
    got = {r.word: r.n for r in tr.small_files_word_count(spark, folder).collect()}
    assert got == dict(expected)
    grep = {r.word: r.n for r in tr.grep_token_count(spark, folder, needle="the").collect()}
    assert grep == {w: n for w, n in expected.items() if "the" in w}


@pytest.mark.parametrize("folder", [tables_dir("sf0.01"), odd_dir()], ids=["sf0.01", "odd"])
def test_log_token_grep_matches_python(spark, folder):
    lines = spark.read.parquet(f"{folder}/log_lines.parquet").select("line").collect()
    expected = collections.Counter(t for r in lines for t in py_escaped(r.line) if "blk_" in t)
    got = {r.word: r.n for r in tr.log_token_grep(spark, folder).collect()}
    assert got == dict(expected)


def test_tokenizer_modes_on_hand_cases(spark):
    # Made-up lines covering empty, blank, escaped and padded input.
    samples = ["", " ", "   ", " a  b ", "a\\ b c", "a\\\\ b", "x\\", "\\ lead", "tab\there", "a  b"]
    df = spark.createDataFrame([(s,) for s in samples], "line string")
    rows = df.select(
        "line",
        tk.space_tokens("line").alias("space"),
        tk.single_space_tokens("line").alias("single"),
        tk.escaped_tokens("line").alias("escaped"),
        tk.keep_empty_tokens("line").alias("keep"),
    ).collect()
    for r in rows:
        assert r.space == [t for t in r.line.split(" ") if t]
        assert r.single == py_single(r.line)
        assert r.escaped == py_escaped(r.line)
        assert r.keep == r.line.split(" ")
    got = {r.line: r for r in rows}
    assert len(got[" a  b "].space) == 2 and len(got[" a  b "].single) == 4
    assert len(got[" a  b "].escaped) == 4 and len(got[" a  b "].keep) == 5


def test_split_lines_terminators(spark):
    # Made-up file contents with every kind of line end.
    texts = [b"", b"a", b"a\n", b"a\r\nb\rc\n", b"\n", b"a\n\n", b"x\r"]
    df = spark.createDataFrame([(t,) for t in texts], "contents binary")
    got = [r.lines for r in df.select(tk.split_lines(tk.decode_utf8("contents")).alias("lines")).collect()]
    assert got == [py_lines(t) for t in texts]


def test_split_lines_null_and_repeated_files(spark):
    # Made-up files: one without contents, and one that is there twice.
    rows = [("a", None), ("b", b"x\r\n\ny"), ("b", b"x\r\n\ny"), (None, b"z\n"), ("c", b"")]
    lines = ops.file_lines(spark.createDataFrame(rows, "filename string, contents binary"), keep=["filename"])
    got = collections.Counter(tuple(r) for r in lines.collect())
    assert got == {("b", "x"): 2, ("b", ""): 2, ("b", "y"): 2, (None, "z"): 1}


def test_split_lines_decodes_a_text_once(spark):
    files = spark.createDataFrame([("a", b"x\ny")], "filename string, contents binary")
    plan = ops.file_lines(files)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("decode(") == 1, plan


def test_tf_idf_hand_case(spark):
    # Three made-up documents.
    docs = spark.createDataFrame(
        [("d1", b"I see the fox"), ("d2", b"fox 9x a_b"), ("d3", b"the")], "filename string, contents binary"
    )
    scores = {(r.term, r.doc): r.score for r in ops.tf_idf(ops.term_counts(docs), 3).collect()}
    assert round(scores[("i", "d1")], 8) == 0.15904042
    assert round(scores[("see", "d1")], 8) == 0.15904042
    assert round(scores[("fox", "d1")], 8) == 0.05869709
    assert round(scores[("fox", "d2")], 8) == 0.17609126
    assert ("the", "d3") not in scores


def test_term_counts_of_repeated_and_odd_documents(spark):
    # Made-up documents: one in two parts, one without a name, one without contents and one without terms.
    rows = [("d1", b"fox Fox cat"), ("d1", b"fox"), (None, b"cat"), (None, b"cat"), ("d2", None), ("d3", b"the 9x")]
    docs = spark.createDataFrame(rows, "filename string, contents binary")
    want = {("fox", "d1", 3, 4), ("cat", "d1", 1, 4), ("cat", None, 2, 2)}
    assert {tuple(r) for r in ops.document_totals(ops.term_counts(docs)).collect()} == want
    counts = ops.materialized_term_counts(docs)
    assert {tuple(r) for r in counts.collect()} == want
    assert sorted(map(str, ops.tf_idf(counts, 4).collect())) == sorted(map(str, ops.tf_idf(ops.term_counts(docs), 4).collect()))


def test_term_totals_shuffle_texts_once(spark):
    docs = spark.createDataFrame([("d1", b"fox")], "filename string, contents binary")
    plan = ops.document_totals(ops.term_counts(docs))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1, plan


def test_inverted_index_hand_case(spark):
    lines = spark.createDataFrame([("u1,x,y",), ("u1,x",), ("u2",)], "line string")
    got = {r.term: r.urls for r in ops.inverted_index(ops.keyword_postings(lines)).collect()}
    assert got == {"x": ["u1", "u1"], "y": ["u1"]}


def test_log_search_repeats_per_token(spark):
    # A made-up log line.
    lines = spark.createDataFrame([("2020-01-01 00:00:00 WARN disk disk0",), ("disk",)], "line string")
    many = ops.search_lines(lines, "disk").collect()
    once = ops.search_lines(lines, "disk", once=True).collect()
    assert len(many) == 3 and len(once) == 2
    assert {(r.day, r.level) for r in once} == {("2020-01-01", "WARN"), ("disk", None)}


@pytest.mark.parametrize("folder", [tables_dir("sf0.01"), odd_dir()], ids=["sf0.01", "odd"])
def test_stemmed_counts_match_python(spark, folder):
    from tidepool.functions.porter import stem
    from tidepool.functions.text import ENGLISH_STOP_WORDS

    import regex

    word = regex.compile(r"[\p{L}\p{N}]+(?:['’][\p{L}\p{N}]+)*")
    expected = collections.Counter()
    for f in spark.read.parquet(f"{folder}/corpus_files.parquet").collect():
        for w in word.findall(bytes(f.contents).decode("utf-8", errors="replace")):
            w = regex.sub(r"['’][sS]$", "", w).lower()
            if w and w not in ENGLISH_STOP_WORDS:
                expected[stem(w)] += 1
    got = {r.stem: r.n for r in tr.stemmed_word_count(spark, folder).collect()}
    assert got == dict(expected)


def test_log_records_join_their_lines(spark):
    # Made-up log lines: a banner, a trace, a time that does not exist and a repeated line.
    lines = ["banner", "2026-02-02 10:00:00,001 ERROR a.B:  lost", "x.Lost: gone", "\tat a.B", "", "2026-02-02 25:00:00,001 INFO no start",
             "2026-02-02 09:00:00,000 INFO a.B: fine", "tail", "2026-02-02 10:00:01,000 FATAL a.B: end"]
    rows = [("h", "f", i, line) for i, line in enumerate(lines, 1)]
    df = spark.createDataFrame(rows + rows[2:3], "host string, file_name string, line_no long, line string")
    got = sorted((r.line_no, r.level, r.message, r.exception, r.more_lines) for r in ops.log_records(df).collect())
    assert got == [(2, "ERROR", "a.B:  lost", "x.Lost: gone", 4), (9, "FATAL", "a.B: end", None, 0)]


def test_records_of_one_file_over_many_blocks(spark):
    lines = spark.read.parquet(f"{tables_dir('sf0.01')}/log_lines.parquet")
    # All lines as one made-up file, numbered in the order of the files.
    order = Window.orderBy("file_name", "line_no")
    one = lines.dropDuplicates(["file_name", "line_no"]).withColumn("line_no", F.row_number().over(order)).withColumn("file_name", F.lit("all.log"))
    one = one.unionByName(one.where("line_no % 7 = 0"))
    want = sorted(map(tuple, ops.log_records(one, block_lines=10**9).collect()))
    assert want and sorted(map(tuple, ops.log_records(one, block_lines=3).collect())) == want
