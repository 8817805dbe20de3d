"""Standalone jobs: explicit locations, written layouts and exit status."""

from __future__ import annotations

import gzip
import json
import os
import tempfile

from tidepool.plans import cli
from tidepool.plans import tabular_reports as tb
from tidepool.plans import text_reports as tr
from tests.conftest import duck_rows, same_rows, tables_dir

SF = tables_dir("sf0.01")


def _out() -> str:
    return tempfile.mkdtemp(prefix="cli-") + "/out"


def _part_lines(folder: str, opener=open) -> list[list[str]]:
    parts = sorted(n for n in os.listdir(folder) if n.startswith("part-"))
    out = []
    for name in parts:
        with opener(os.path.join(folder, name), "rt") as handle:
            out.append(handle.read().splitlines())
    return out


def test_ingest_reports_counts(spark, capsys):
    out = _out()
    assert cli.main(["ingest_quote_files", "--quote-lines", f"{SF}/quote_lines.parquet", "--output", out,
                     "--quarantine", out + "_q"]) == 0
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert report["read"] == report["skipped"] + report["accepted"] + report["rejected"]


def test_log_search_is_compressed_and_sorted(spark):
    out = _out()
    assert cli.main(["log_search", "--tables", SF, "--needle", "disk", "--output", out]) == 0
    parts = _part_lines(out, gzip.open)
    lines = [ln for part in parts for ln in part]
    keys = [tuple(ln.split("\t")[:2]) for ln in lines]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1]))
    assert len(lines) == len(duck_rows(tr.LOG_SEARCH_SQL, SF))


def test_population_totals_five_ordered_files(spark):
    out = _out()
    assert cli.main(["population_totals_ordered", "--tables", SF, "--output", out]) == 0
    parts = _part_lines(out)
    assert 1 < len(parts) <= 5
    rows = [ln.split("\t") for part in parts for ln in part]
    assert [(s, int(t)) for s, t in rows] == duck_rows(tb.POPULATION_TOTALS_ORDERED_SQL, SF)


def test_state_mean_reports_counts(spark, capsys):
    out = _out()
    assert cli.main(["state_mean_measure", "--tables", SF, "--output", out]) == 0
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert report["input_lines"] == duck_rows("SELECT count(*) FROM county_lines", SF)[0][0]
    assert report["output_groups"] == len(duck_rows(tb.STATE_MEAN_MEASURE_SQL, SF))


def test_tf_idf_formats_scores_and_fails_loudly(spark):
    packed = tempfile.mkdtemp(prefix="packed-")
    src = tempfile.mkdtemp(prefix="docs-")
    # Three made-up documents.
    for name, text in {"d1": "I see the fox", "d2": "fox 9x a_b", "d3": "the"}.items():
        with open(os.path.join(src, name), "w") as handle:
            handle.write(text)
    out = _out()
    assert cli.main(["tf_idf_scores", "--corpus-dir", src, "--packed", packed + "/c", "--output", out]) == 0
    rows = {tuple(ln.split("\t")[:2]): ln.split("\t")[2] for part in _part_lines(out) for ln in part}
    assert rows[("fox", "d2")] == "0.17609126"
    assert cli.main(["tf_idf_scores", "--packed", packed + "/missing", "--output", _out()]) != 0


def test_top_visitors_file(spark):
    out = _out()
    assert cli.main(["top_visitors", "--tables", SF, "--output", out]) == 0
    rows = [tuple(ln.split("\t")) for part in _part_lines(out) for ln in part]
    assert [(n, int(c)) for n, c in rows] == duck_rows(tb.TOP_VISITORS_SQL, SF)


def test_inverted_index_text(spark):
    out = _out()
    assert cli.main(["inverted_index", "--tables", SF, "--output", out]) == 0
    lines = [ln for part in _part_lines(out) for ln in part]
    expected = {term: ",".join(urls) for term, urls in duck_rows(tr.INVERTED_INDEX_SQL, SF)}
    got = dict(ln.split("\t", 1) for ln in lines)
    assert got == expected
    assert not any(v.endswith(",") and v for v in got.values() if v != "")


def test_moving_average_from_raw_files(spark):
    from tidepool.plans import ingest_jobs as ij

    base = _out()
    assert cli.main(["quote_file_moving_average", "--quote-lines", f"{SF}/quote_lines.parquet", "--series",
                     base + "/series", "--quarantine", base + "/rejects", "--output", base + "/ma"]) == 0
    same_rows(spark.read.parquet(base + "/ma").collect(), duck_rows(ij.QUOTE_FILE_MOVING_AVERAGE_SQL, SF))
    assert spark.read.parquet(base + "/rejects").count() == len(duck_rows(ij.QUOTE_LINE_REJECTS_SQL, SF))


def test_sketch_join_job_reports_false_positives(spark, capsys):
    from tidepool.plans import market_reports as mr

    base = _out()
    assert cli.main(["sketch_filtered_dividend_join", "--quotes", f"{SF}/quotes.parquet", "--dividend-events",
                     f"{SF}/dividend_events.parquet", "--sketch", base + "/sketch", "--output", base + "/bars"]) == 0
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert report["false_positive_keys"] >= 0
    assert spark.read.parquet(base + "/bars").count() == len(duck_rows(mr.PRICES_ON_DIVIDEND_DAYS_SQL, SF))


def test_stream_word_count_job(spark):
    from tidepool.plans import stream_jobs as sj

    base = _out()
    assert cli.main(["stream_word_count", "--source", SF, "--glob", "sentences.parquet", "--checkpoint",
                     base + "/cp", "--output", base + "/counts"]) == 0
    got = sorted(tuple(r) for r in spark.read.parquet(base + "/counts").collect())
    assert got == sorted(duck_rows(sj.STREAM_WORD_COUNT_SQL, SF))


def test_hourly_top_words_job(spark):
    from tidepool.plans import stream_jobs as sj
    from tidepool.sources.snapshots import read_snapshot

    base = _out()
    assert cli.main(["hourly_top_words", "--source", SF, "--glob", "sentences.parquet", "--checkpoint", base + "/cp",
                     "--output", base + "/top", "--k", "3"]) == 0
    want = [r for r in duck_rows(sj.HOURLY_TOP_WORDS_SQL, SF) if r[1] <= 3]
    same_rows(read_snapshot(spark, base + "/top").collect(), want)


def test_state_means_in_five_sorted_outputs(spark):
    out = _out()
    assert cli.main(["state_mean_sharded", "--tables", SF, "--output", out]) == 0
    expected = {(s, m, sh) for s, m, sh in duck_rows(tb.STATE_MEAN_SHARDED_SQL, SF)}
    seen = set()
    for folder in sorted(os.listdir(out)):
        if not folder.startswith("shard="):
            continue
        shard = int(folder.split("=")[1])
        parts = _part_lines(os.path.join(out, folder))
        states = [ln.split("\t")[0] for part in parts for ln in part]
        assert states == sorted(states)
        seen |= {(ln.split("\t")[0], float(ln.split("\t")[1]), shard) for part in parts for ln in part}
    assert seen == expected


def test_pack_and_routed_export_jobs(spark, capsys):
    src = tempfile.mkdtemp(prefix="pack-cli-")
    # Made-up small files.
    for name, text in {"a": "x", "_b": "", ".c": "y\n"}.items():
        with open(os.path.join(src, name), "w") as handle:
            handle.write(text)
    out = _out()
    assert cli.main(["pack_small_files", "--directory", src, "--output", out]) == 0
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1])["files"] == 3
    routed = _out()
    assert cli.main(["dividend_change_routed_export", "--tables", SF, "--output", routed]) == 0
    assert {name for name in os.listdir(routed) if not name.startswith(("_", "."))} <= {"pos", "neg"}


def test_visitor_report_is_written_in_order(spark):
    out = _out()
    assert cli.main(["visitor_report", "--tables", SF, "--output", out]) == 0
    expected = [r.line for r in tb.visitor_report(spark, SF).orderBy("position").collect()]
    assert expected and _part_lines(out) == [expected]
