"""Sentence-stream jobs: final output equals the batch answer, across restarts."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from hypothesis import given
from hypothesis.strategies import integers, lists
from pyspark.sql import functions as F

from tidepool.plans import stream_jobs as sj
from tidepool.sources.snapshots import read_snapshot
from tidepool.streaming import incidents
from tidepool.streaming import sentences as st
from tests.conftest import duck_rows, odd_dir, same_rows, tables_dir

CASES = [
    (sj.publish_sentences, sj.PUBLISH_SENTENCES_SQL),
    (sj.stream_sentence_words, sj.STREAM_SENTENCE_WORDS_SQL),
    (sj.running_word_count, sj.RUNNING_WORD_COUNT_SQL),
    (sj.running_word_count_keep_empty, sj.RUNNING_WORD_COUNT_KEEP_EMPTY_SQL),
    (sj.stream_word_count, sj.STREAM_WORD_COUNT_SQL),
    (sj.archive_sentence_stream, sj.ARCHIVE_SENTENCE_STREAM_SQL),
    (sj.query_word_counts, sj.QUERY_WORD_COUNTS_SQL),
    (sj.hourly_top_words, sj.HOURLY_TOP_WORDS_SQL),
    (sj.log_error_incidents, sj.LOG_ERROR_INCIDENTS_SQL),
]


@pytest.mark.parametrize("folder", [tables_dir("sf0.01"), odd_dir()], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, folder):
    same_rows(job(spark, folder).collect(), duck_rows(sql, folder))


def _split_topic(spark, folder: str, pieces: int) -> list[str]:
    """Write the sentences table as several files, in table order, into a new folder."""
    rows = spark.read.parquet(f"{folder}/sentences.parquet").withColumn("_i", F.monotonically_increasing_id())
    staged = tempfile.mkdtemp(prefix="topic-stage-") + "/pieces"
    rows.withColumn("_piece", F.pmod(F.col("_i"), F.lit(pieces))).drop("_i").write.partitionBy("_piece").parquet(staged)
    return [os.path.join(staged, f"_piece={i}") for i in range(pieces)]


def test_restart_counts_nothing_twice(spark):
    folder = tables_dir("sf0.01")
    parts = _split_topic(spark, folder, 4)
    topic = tempfile.mkdtemp(prefix="topic-")
    work = tempfile.mkdtemp(prefix="stream-")
    source = os.path.join(topic, "files")
    os.makedirs(source)

    def copy(i: int) -> None:
        spark.read.parquet(parts[i]).coalesce(1).write.parquet(os.path.join(topic, f"tmp{i}"))
        for name in os.listdir(os.path.join(topic, f"tmp{i}")):
            if name.endswith(".parquet"):
                os.link(os.path.join(topic, f"tmp{i}", name), os.path.join(source, f"part{i}-{name}"))

    def run_all() -> None:
        one = {"max_files_per_trigger": 1}
        sj.run_stream_word_count(spark, source, work + "/cp", **one)
        sj.run_running_word_count(spark, source, work + "/running", work + "/cp2", **one)
        sj.run_archive_sentences(spark, source, work + "/archive", work + "/cp3", records_per_file=300, **one)
        sj.run_hourly_top_words(spark, source, work + "/top", work + "/cp4", **one)

    copy(0)
    copy(1)
    run_all()
    # Restart on the same checkpoints after more messages (and the first files again) arrive.
    copy(2)
    copy(3)
    run_all()

    counts = st.read_counts(spark, work + "/cp")
    same_rows(counts.collect(), duck_rows(sj.STREAM_WORD_COUNT_SQL, folder))
    same_rows(spark.read.parquet(work + "/running").collect(), duck_rows(sj.RUNNING_WORD_COUNT_SQL, folder))
    same_rows(sj.read_archive(spark, work + "/archive").collect(), duck_rows(sj.ARCHIVE_SENTENCE_STREAM_SQL, folder))
    same_rows(read_snapshot(spark, work + "/top").collect(), duck_rows(sj.HOURLY_TOP_WORDS_SQL, folder))
    files = [n for n in os.listdir(work + "/archive") if n.startswith("part-")]
    assert len(files) >= spark.read.text(work + "/archive").count() // 300
    # The topic has no gaps, so each stripe of a topic partition has seen one run of offsets.
    seen = spark.read.format("statestore").option("operatorId", 1).load(work + "/cp")
    partitions = spark.read.parquet(f"{folder}/sentences.parquet").select("topic_partition").distinct().count()
    runs = [r[0] for r in seen.select(F.size("value.groupState.first")).collect()]
    assert runs == [1] * partitions * st.STRIPES


def _messages_in_files(spark, batches):
    """A topic folder with one file per batch of made-up messages, to be read one file at a time."""
    topic = tempfile.mkdtemp(prefix="topic-")
    os.makedirs(f"{topic}/files")
    for i, rows in enumerate(batches):
        table = spark.createDataFrame(rows, "p int, o long, c string, s string, t string").select(
            F.col("p").alias("topic_partition"), F.col("o").alias("msg_offset"), F.col("c").alias("category"),
            F.col("s").alias("sentence"), F.col("t").cast("timestamp_ntz").alias("produced_at"))
        table.coalesce(1).write.parquet(f"{topic}/b{i}")
        for name in os.listdir(f"{topic}/b{i}"):
            if name.endswith(".parquet"):
                os.link(f"{topic}/b{i}/{name}", f"{topic}/files/{i}-{name}")
                os.utime(f"{topic}/files/{i}-{name}", (1e9 + i, 1e9 + i))
    return f"{topic}/files"


def test_rankings_follow_late_messages(spark):
    source = _messages_in_files(spark, [
        [(0, 0, "Office", "b b a", "2026-03-02 10:59:59.999999"), (0, 40, "Office", "c c c", "2026-03-02 11:00:00")],
        [(0, 3, "Office", "a a c d", "2026-03-02 10:00:00"), (0, 0, "Office", "b b a", "2026-03-02 10:59:59.999999")],
    ])
    work = tempfile.mkdtemp(prefix="late-")
    sj.run_hourly_top_words(spark, source, work + "/top", work + "/cp", k=2, max_files_per_trigger=1)
    got = sorted((r.hour.hour, r.position, r.word, r.n) for r in read_snapshot(spark, work + "/top").collect())
    assert got == [(10, 1, "a", 3), (10, 2, "b", 2), (11, 1, "c", 3)]


@given(lists(integers(0, 30), min_size=1, max_size=40), lists(integers(0, 30), max_size=40))
def test_runs_of_offsets(before, more):
    runs = st._with_offsets(*st._with_offsets(np.zeros(0, int), np.zeros(0, int), np.unique(np.array(before, int))),
                            np.array(sorted(set(more) - set(before)), int))
    covered = [i for a, b in zip(*runs) for i in range(a, b + 1)]
    assert covered == sorted(set(before) | set(more)) and all(b + 1 < a for b, a in zip(runs[1], runs[0][1:]))


def test_archive_keeps_line_ends_and_backslashes(spark):
    # Made-up sentences.
    sentences = ["one\rtwo", "a\nb\r\n", "\\n \\\\r\\", "\\\n", "", ",x", "plain"]
    source = _messages_in_files(spark, [[(0, i, "Civic", s, None) for i, s in enumerate(sentences)]])
    work = tempfile.mkdtemp(prefix="archive-")
    sj.run_archive_sentences(spark, source, work + "/out", work + "/cp")
    assert spark.read.text(work + "/out").count() == len(sentences)
    assert sorted(r.line for r in sj.read_archive(spark, work + "/out").collect()) == sorted("Civic," + s for s in sentences)


def test_running_counts_hand_case(spark):
    # Two made-up micro-batches: 'a b a' then 'a c'.
    source = _messages_in_files(spark, [[(0, 0, "Office", "a b a", None)], [(0, 1, "Office", "a c", None)]])
    work = tempfile.mkdtemp(prefix="hand-")
    sj.run_running_word_count(spark, source, work + "/out", work + "/cp", max_files_per_trigger=1)
    got = sorted((r.word, r.n) for r in spark.read.parquet(work + "/out").collect())
    assert got == [("a", 1), ("a", 2), ("a", 3), ("b", 1), ("c", 1)]
    sj.run_stream_word_count(spark, source, work + "/cp2", max_files_per_trigger=1)
    counts = st.read_counts(spark, work + "/cp2")
    assert sorted((r.word, r.n) for r in counts.collect()) == [("a", 3), ("b", 1), ("c", 1)]
    # Made-up word-list queries.
    asked = spark.createDataFrame([("a z",), ("a a",), ("z",)], "query string")
    got = {r.query: r.total for r in st.query_totals(counts, asked).collect()}
    assert got == {"a z": 3, "a a": 6, "z": 0}


def test_query_word_counts_against_sql(spark):
    folder = tables_dir("sf0.01")
    queries = ["the", "the of", "a the a", "fox", ""]
    got = {r.query: r.total for r in sj.query_word_counts(spark, folder, queries).collect()}
    counts = dict(duck_rows(sj.STREAM_WORD_COUNT_SQL, folder))
    for q in queries:
        words = st_single(q)
        assert got[q] == sum(counts.get(w, 0) for w in words)


def st_single(text: str) -> list[str]:
    if text == "":
        return [""]
    out = text.split(" ")
    while out and out[-1] == "":
        out.pop()
    return out


def test_incidents_join_over_late_errors_and_a_restart(spark):
    # Made-up log lines: two bursts at first, which a late error joins; exactly ten minutes are no pause.
    batches = [
        [("h", "a", 1, "2026-02-02 10:00:00,000 ERROR x: m"), ("h", "b", 1, "2026-02-02 10:20:00,001 FATAL x: m"), ("g", "c", 1, "2026-02-02 10:00:00,000 ERROR ")],
        [("h", "b", 2, "2026-02-02 10:10:00,000 ERROR x: m"), ("h", "a", 1, "2026-02-02 10:00:00,000 ERROR x: m"), ("h", "b", 3, "2026-02-02 10:05:00,000 WARN x"),
         ("h", "b", 4, "2026-02-30 10:05:00,000 ERROR x"), ("g", "c", 2, "\tat x.y")],
        [("h", "a", 2, "2026-02-02 10:10:00,001 ERROR x: late")],
    ]
    source, checkpoint = tempfile.mkdtemp(prefix="lines-"), tempfile.mkdtemp(prefix="incidents-") + "/cp"
    counts = []
    for rows in batches:
        spark.createDataFrame(rows, incidents.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        sj.run_log_error_incidents(spark, source, checkpoint)
        found = sorted((r.host, f"{r.started_at:%H:%M:%S.%f}", f"{r.ended_at:%H:%M:%S.%f}", r.errors, r.fatal) for r in incidents.read_incidents(spark, checkpoint).collect())
        counts.append(len(found))
    assert counts == [3, 3, 2]
    assert found == [("g", "10:00:00.000000", "10:00:00.000000", 1, 0), ("h", "10:00:00.000000", "10:20:00.001000", 4, 1)]
