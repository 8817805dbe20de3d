"""Standalone command-line jobs with explicit input and output locations.

Usage::

    python -m tidepool.plans.cli <job> [options]

Inputs are Parquet tables (a path per table, or ``--tables`` for a folder holding
``<name>.parquet`` tables). Every job exits with status 0 on success and a non-zero
status when any stage fails.
"""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import market as market_ops
from tidepool.operators import tabular as tabular_ops
from tidepool.operators import text as text_ops
from tidepool.plans import export_jobs, ingest_jobs, sketch_jobs, stream_jobs
from tidepool.session import get_session
from tidepool.sources import jdbc
from tidepool.sources.market import daily_bars
from tidepool.sources.packing import pack_files, read_packed
from tidepool.sources.sinks import write_lines, write_total_order
from tidepool.streaming.sentences import read_counts


def _report(**values) -> None:
    print(json.dumps(values, default=str))


def _table(args: argparse.Namespace, spark: SparkSession, name: str) -> DataFrame:
    explicit = getattr(args, name, None)
    if explicit:
        return spark.read.parquet(explicit)
    if not args.tables:
        raise SystemExit(f"--{name} or --tables is required")
    return spark.read.parquet(f"{args.tables.rstrip('/')}/{name}.parquet")


def ingest_quote_files(spark: SparkSession, args: argparse.Namespace) -> None:
    counts = ingest_jobs.run_ingest_quote_files(spark, args.quote_lines, args.output, args.quarantine)
    _report(job="ingest_quote_files", **counts.__dict__)


def yearly_stock_summary(spark: SparkSession, args: argparse.Namespace) -> None:
    summary = market_ops.yearly_stock_summary(_table(args, spark, "quotes"), _table(args, spark, "dividend_events"))
    summary.write.mode("overwrite").parquet(args.output)


def word_count(spark: SparkSession, args: argparse.Namespace) -> None:
    lines = text_ops.file_lines(_table(args, spark, "corpus_files"))
    counts = text_ops.word_count(lines)
    write_lines(counts, args.output, ["word", "n"], sep=args.sep)


def log_search(spark: SparkSession, args: argparse.Namespace) -> None:
    lines = _table(args, spark, "log_lines")
    found = text_ops.search_lines(lines, args.needle, once=args.once, order_by=["file_name", "line_no"])
    write_lines(found, args.output, ["day", "level", "line"], sep=args.sep, compression=args.codec)


def population_totals_ordered(spark: SparkSession, args: argparse.Namespace) -> None:
    pairs = tabular_ops.place_populations(_table(args, spark, "population_lines"))
    write_total_order(tabular_ops.totals(pairs), args.output, "state", files=args.files, sep=args.sep)


def state_mean_measure(spark: SparkSession, args: argparse.Namespace) -> None:
    lines, lines_seen = tabular_ops.audit_counts(_table(args, spark, "county_lines"), "input_lines")
    means, groups_seen = tabular_ops.audit_counts(tabular_ops.group_mean(tabular_ops.county_measures(lines)),
                                                  "output_groups")
    means.write.mode("overwrite").parquet(args.output)
    _report(job="state_mean_measure", input_lines=lines_seen.get["rows"], output_groups=groups_seen.get["rows"])


def state_mean_sharded(spark: SparkSession, args: argparse.Namespace) -> None:
    from tidepool.sources.sinks import write_sharded_sorted

    means = tabular_ops.group_mean(tabular_ops.county_measures(_table(args, spark, "county_lines")))
    sharded = tabular_ops.shard_by_initial(means, "state", args.shards)
    write_sharded_sorted(sharded, args.output, shard="shard", order=["state"],
                         cols=["state", "mean"], sep=args.sep)


def top_visitors(spark: SparkSession, args: argparse.Namespace) -> None:
    matching = tabular_ops.lines_with_field_containing(_table(args, spark, "visit_lines"), args.needle)
    top = tabular_ops.top_k(tabular_ops.count_by_name(matching), args.k)
    write_lines(top.coalesce(1), args.output, ["name", "n"], sep=args.sep)


def visitor_report(spark: SparkSession, args: argparse.Namespace) -> None:
    matching = tabular_ops.lines_with_field_containing(_table(args, spark, "visit_lines"), args.needle)
    top = tabular_ops.top_k(tabular_ops.count_by_name(matching), args.k)
    write_lines(tabular_ops.report_lines(top).orderBy("position").coalesce(1), args.output, ["line"])


def tf_idf_scores(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.corpus_dir:
        pack_files(spark, args.corpus_dir, args.packed)
    files, total_docs = read_packed(spark, args.packed)
    scores = text_ops.tf_idf(text_ops.materialized_term_counts(files), total_docs)
    shown = scores.select("term", "doc", F.expr("format_number(score, '###.########')").alias("score"))
    write_lines(shown, args.output, ["term", "doc", "score"], sep=args.sep)


def quote_file_moving_average(spark: SparkSession, args: argparse.Namespace) -> None:
    ingest_jobs.run_quote_file_moving_average(spark, args.quote_lines, args.series, args.quarantine, args.output, args.n)


def dividend_file_changes(spark: SparkSession, args: argparse.Namespace) -> None:
    changes = ingest_jobs.run_dividend_file_changes(spark, args.files, args.table, args.location, args.quarantine, args.eps)
    write_lines(changes.orderBy("symbol", "trade_date"), args.output, ["symbol", "trade_date", "change"], sep=args.sep)


def sketch_filtered_dividend_join(spark: SparkSession, args: argparse.Namespace) -> None:
    false_positives = sketch_jobs.run_sketch_filtered_dividend_join(
        spark, args.quotes, args.dividend_events, args.sketch, args.output, args.symbol, args.bits, args.hashes
    )
    _report(job="sketch_filtered_dividend_join", false_positive_keys=false_positives)


def stream_word_count(spark: SparkSession, args: argparse.Namespace) -> None:
    stream_jobs.run_stream_word_count(spark, args.source, args.checkpoint, args.glob, args.files_per_batch)
    read_counts(spark, args.checkpoint).write.mode("overwrite").parquet(args.output)


def hourly_top_words(spark: SparkSession, args: argparse.Namespace) -> None:
    stream_jobs.run_hourly_top_words(spark, args.source, args.output, args.checkpoint, args.k, args.glob, args.files_per_batch)


def dividend_change_routed_export(spark: SparkSession, args: argparse.Namespace) -> None:
    changes = export_jobs.routed_dividend_changes(_table(args, spark, "dividend_events"), args.shards)
    export_jobs.write_routed_changes(changes, args.output, args.sep)


def pack_small_files(spark: SparkSession, args: argparse.Namespace) -> None:
    _report(job="pack_small_files", files=pack_files(spark, args.directory, args.output))


def symbol_on_balance_volume(spark: SparkSession, args: argparse.Namespace) -> None:
    quotes = _table(args, spark, "quotes").where(F.col("symbol") == args.symbol)
    obv = market_ops.on_balance_volume(daily_bars(quotes)).orderBy("trade_date")
    write_lines(obv.coalesce(1), args.output, ["trade_date", "close", "volume", "obv"], sep=args.sep)


def inverted_index(spark: SparkSession, args: argparse.Namespace) -> None:
    index = text_ops.inverted_index(text_ops.keyword_postings(_table(args, spark, "page_keyword_lines")))
    export_jobs.write_inverted_index(index, args.output)


def _jdbc_properties(args: argparse.Namespace) -> dict[str, str]:
    props = {}
    if args.user:
        props["user"] = args.user
    if args.password_env:
        import os

        props["password"] = os.environ[args.password_env]
    if args.jdbc_driver:
        props["driver"] = args.jdbc_driver
    return props


def department_payroll(spark: SparkSession, args: argparse.Namespace) -> None:
    props = _jdbc_properties(args)
    lower, upper = jdbc.id_bounds(spark, args.url, args.table, "id", props)
    staff = jdbc.read_id_ranges(spark, args.url, args.table, ["department", "salary"], "id", lower, upper + 1,
                                args.partitions, props)
    tabular_ops.payroll(staff).write.mode("overwrite").parquet(args.output)


def export_salary_rows(spark: SparkSession, args: argparse.Namespace) -> None:
    props = _jdbc_properties(args)
    lower, upper = jdbc.id_bounds(spark, args.url, args.table, "id", props)
    staff = jdbc.read_id_ranges(spark, args.url, args.table, ["id", "department", "salary"], "id", lower, upper + 1,
                                args.partitions, props)
    rows = tabular_ops.number_rows(staff, "id").select("department", "salary", "mapkey")
    jdbc.append_rows(rows, args.url, args.target, props)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tidepool", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master URL (defaults to the environment's)")
    jobs = parser.add_subparsers(dest="job", required=True)

    def job(name: str, fn: Callable, tables: list[str] = ()) -> argparse.ArgumentParser:
        sub = jobs.add_parser(name)
        sub.set_defaults(run=fn)
        sub.add_argument("--tables", help="folder holding <name>.parquet tables")
        for t in tables:
            sub.add_argument(f"--{t}", dest=t, help=f"path of the {t} table")
        sub.add_argument("--sep", default="\t")
        return sub

    p = job("ingest_quote_files", ingest_quote_files)
    p.add_argument("--quote-lines", dest="quote_lines", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--quarantine", required=True)
    p = job("yearly_stock_summary", yearly_stock_summary, ["quotes", "dividend_events"])
    p.add_argument("--output", required=True)
    p = job("word_count", word_count, ["corpus_files"])
    p.add_argument("--output", required=True)
    p = job("log_search", log_search, ["log_lines"])
    p.add_argument("--needle", required=True)
    p.add_argument("--once", action="store_true")
    p.add_argument("--codec", default="gzip")
    p.add_argument("--output", required=True)
    p = job("population_totals_ordered", population_totals_ordered, ["population_lines"])
    p.add_argument("--files", type=int, default=5)
    p.add_argument("--output", required=True)
    p = job("state_mean_measure", state_mean_measure, ["county_lines"])
    p.add_argument("--output", required=True)
    p = job("state_mean_sharded", state_mean_sharded, ["county_lines"])
    p.add_argument("--shards", type=int, default=5)
    p.add_argument("--output", required=True)
    p = job("top_visitors", top_visitors, ["visit_lines"])
    p.add_argument("--needle", default="POTUS")
    p.add_argument("--k", type=int, default=50)
    p.add_argument("--output", required=True)
    p = job("visitor_report", visitor_report, ["visit_lines"])
    p.add_argument("--needle", default="POTUS")
    p.add_argument("--k", type=int, default=50)
    p.add_argument("--output", required=True)
    p = job("tf_idf_scores", tf_idf_scores)
    p.add_argument("--corpus-dir", dest="corpus_dir", help="directory of small files to pack first")
    p.add_argument("--packed", required=True, help="packed corpus (written when --corpus-dir is given)")
    p.add_argument("--output", required=True)
    p = job("quote_file_moving_average", quote_file_moving_average)
    p.add_argument("--quote-lines", dest="quote_lines", required=True)
    p.add_argument("--series", required=True)
    p.add_argument("--quarantine", required=True)
    p.add_argument("--n", type=int, default=50)
    p.add_argument("--output", required=True)
    p = job("dividend_file_changes", dividend_file_changes)
    p.add_argument("--files", required=True, help="folder of comma-separated dividend files with headers")
    p.add_argument("--table", default="dividend_records", help="catalog table that the files replace")
    p.add_argument("--location", required=True, help="folder for the table's data")
    p.add_argument("--quarantine", required=True)
    p.add_argument("--eps", type=float, default=1e-6)
    p.add_argument("--output", required=True)
    p = job("sketch_filtered_dividend_join", sketch_filtered_dividend_join)
    p.add_argument("--quotes", required=True)
    p.add_argument("--dividend-events", dest="dividend_events", required=True)
    p.add_argument("--sketch", required=True)
    p.add_argument("--symbol", default=None)
    p.add_argument("--bits", type=int, default=10000)
    p.add_argument("--hashes", type=int, default=2)
    p.add_argument("--output", required=True)
    for name, fn in (("stream_word_count", stream_word_count), ("hourly_top_words", hourly_top_words)):
        p = job(name, fn)
        p.add_argument("--source", required=True, help="folder of message files")
        p.add_argument("--glob", default=None, help="only message files whose names match")
        p.add_argument("--files-per-batch", dest="files_per_batch", type=int, default=None)
        p.add_argument("--checkpoint", required=True)
        p.add_argument("--output", required=True)
    p.add_argument("--k", type=int, default=10, help="words per hour")
    p = job("dividend_change_routed_export", dividend_change_routed_export, ["dividend_events"])
    p.add_argument("--shards", type=int, default=3)
    p.add_argument("--output", required=True)
    p = job("pack_small_files", pack_small_files)
    p.add_argument("--directory", required=True)
    p.add_argument("--output", required=True)
    p = job("inverted_index", inverted_index, ["page_keyword_lines"])
    p.add_argument("--output", required=True)
    for name, fn in (("department_payroll", department_payroll), ("export_salary_rows", export_salary_rows)):
        p = job(name, fn)
        p.add_argument("--url", required=True, help="JDBC URL of the employee database")
        p.add_argument("--table", default="employees")
        p.add_argument("--partitions", type=int, default=8, help="parallel id ranges")
        p.add_argument("--user", default=None)
        p.add_argument("--password-env", dest="password_env", default=None, help="environment variable with the password")
        p.add_argument("--jdbc-driver", dest="jdbc_driver", default=None)
        if name == "department_payroll":
            p.add_argument("--output", required=True)
        else:
            p.add_argument("--target", default="salary_export", help="table receiving (department, salary, mapkey)")
    p = job("symbol_on_balance_volume", symbol_on_balance_volume, ["quotes"])
    p.add_argument("--symbol", required=True)
    p.add_argument("--output", required=True)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = get_session(f"tidepool-{args.job}", master=args.master)
    try:
        args.run(spark, args)
    except Exception as error:
        print(f"{args.job} failed: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
