"""Sentence-stream jobs.

``run_*`` functions start a streaming query from a message folder into explicit output
and checkpoint locations; with ``available_now`` they process everything available and
stop, and a later run with the same checkpoint continues where the last one ended.

The ``(spark, tables)`` functions stream the ``sentences`` table of a folder as the
topic, into fresh locations below the shared checkpoint folder, and return the final
output read back as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.parsing import restore_line_ends
from tidepool.session import scratch_path
from tidepool.sources.snapshots import read_snapshot
from tidepool.streaming import incidents
from tidepool.streaming import sentences as st

ARCHIVE_RECORDS_PER_FILE = 1000
DEFAULT_QUERIES = ["the", "the of", "a the a", "fox"]


def _topic(tables: str, name: str = "sentences") -> str:
    """A table, be it one file or a folder; a stream's plain path can't be a file, a pattern can."""
    return f"{tables.rstrip('/')}/{name}.parque[t]"


def _run(query) -> None:
    query.awaitTermination()


def run_publish_sentences(spark: SparkSession, source: str, out: str, checkpoint: str, name_glob: str | None = None,
                          max_files_per_trigger: int | None = None) -> None:
    """Publish each message once as a ``(key=category, value=sentence)`` record."""
    messages = st.unique_messages(st.read_topic(spark, source, name_glob, max_files_per_trigger))
    _run(st.append_to_files(st.keyed_records(messages), out, checkpoint))


def run_sentence_words(spark: SparkSession, source: str, out: str, checkpoint: str, name_glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> None:
    """Split every message once into positioned words."""
    messages = st.unique_messages(st.read_topic(spark, source, name_glob, max_files_per_trigger))
    _run(st.append_to_files(st.sentence_words(messages), out, checkpoint))


def run_running_word_count(spark: SparkSession, source: str, out: str, checkpoint: str, splitter: str = "whitespace",
                           name_glob: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Emit ``(word, n)`` at every occurrence, with per-word counts kept in state.

    A query may have one custom state only, which the counts take. So copies are dropped by
    Spark's own de-duplication, whose state grows with the messages: use the RocksDB state store.
    """
    messages = st.read_topic(spark, source, name_glob, max_files_per_trigger).dropDuplicates(st.MESSAGE_KEY)
    _run(st.append_to_files(st.running_counts(st.word_tokens(messages, splitter)), out, checkpoint))


def run_stream_word_count(spark: SparkSession, source: str, checkpoint: str,
                          name_glob: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Maintain ``(word, n)`` counts in the query's state; ``read_counts`` answers from it at any time."""
    messages = st.unique_messages(st.read_topic(spark, source, name_glob, max_files_per_trigger))
    _run(st.keep_counts(st.word_counts(st.word_tokens(messages, "single")), checkpoint))


def run_hourly_top_words(spark: SparkSession, source: str, table: str, checkpoint: str, k: int = 10,
                         name_glob: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Maintain the ``k`` most frequent words of every hour, updated once per micro-batch."""
    messages = st.unique_messages(st.read_topic(spark, source, name_glob, max_files_per_trigger))
    counts = st.hour_words(messages).groupBy("hour", "word").agg(F.count(F.lit(1)).alias("n"))
    _run(st.rank_into_table(counts, table, checkpoint, k))


def run_log_error_incidents(spark: SparkSession, source: str, checkpoint: str, pause_minutes: float = 10,
                            name_glob: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Maintain each host's bursts of errors in the query's state; ``read_incidents`` lists them at any time."""
    lines = st.read_topic(spark, source, name_glob, max_files_per_trigger, incidents.LINE_SCHEMA)
    _run(incidents.keep_incidents(incidents.error_lines(lines), checkpoint, pause_minutes))


def run_archive_sentences(spark: SparkSession, source: str, out: str, checkpoint: str,
                          records_per_file: int = ARCHIVE_RECORDS_PER_FILE, name_glob: str | None = None,
                          max_files_per_trigger: int | None = None) -> None:
    """Append ``category,sentence`` lines to text files of at most ``records_per_file`` lines."""
    messages = st.unique_messages(st.read_topic(spark, source, name_glob, max_files_per_trigger))
    _run(st.append_to_files(st.archive_line(messages), out, checkpoint, fmt="text",
                            max_records_per_file=records_per_file))


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The ``line`` of every archived message, as it was before line ends were escaped."""
    return spark.read.text(archive).select(restore_line_ends(F.col("value")).alias("line"))


def _fresh(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, name)
    return base + "/out", base + "/checkpoint"


def publish_sentences(spark: SparkSession, tables: str) -> DataFrame:
    """Every message of the sentence topic published once, keyed by category."""
    out, cp = _fresh(spark, "published")
    run_publish_sentences(spark, _topic(tables), out, cp)
    return spark.read.parquet(out)


PUBLISH_SENTENCES_SQL = """
SELECT key, value FROM (SELECT DISTINCT topic_partition, msg_offset, category AS key, sentence AS value FROM sentences)
"""


def stream_sentence_words(spark: SparkSession, tables: str) -> DataFrame:
    """``(topic_partition, msg_offset, pos, word)`` for every token of every message."""
    out, cp = _fresh(spark, "sentence_words")
    run_sentence_words(spark, _topic(tables), out, cp)
    return spark.read.parquet(out)


_UNIQUE_SENTENCES_SQL = """
WITH m AS (SELECT DISTINCT topic_partition, msg_offset, sentence FROM sentences),
t AS (SELECT topic_partition, msg_offset,
             CASE WHEN sentence = '' THEN [''] WHEN rtrim(sentence, ' ') = '' THEN []
                  ELSE string_split(rtrim(sentence, ' '), ' ') END AS toks FROM m)
"""

STREAM_SENTENCE_WORDS_SQL = _UNIQUE_SENTENCES_SQL + """
SELECT topic_partition, msg_offset, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS word
FROM t
"""


def running_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Running counts emitted at every occurrence (whitespace splitter)."""
    out, cp = _fresh(spark, "running_counts")
    run_running_word_count(spark, _topic(tables), out, cp, "whitespace")
    return spark.read.parquet(out)


RUNNING_WORD_COUNT_SQL = """
WITH m AS (SELECT DISTINCT topic_partition, msg_offset, sentence FROM sentences),
w AS (SELECT unnest(regexp_extract_all(sentence, '[^ \\t\\r\\n\\f\\v]+')) AS word FROM m),
c AS (SELECT word, count(*) AS total FROM w GROUP BY word)
SELECT word, unnest(range(1, total + 1)) AS n FROM c
"""


def running_word_count_keep_empty(spark: SparkSession, tables: str) -> DataFrame:
    """Running counts emitted at every occurrence; every empty token is a word."""
    out, cp = _fresh(spark, "running_counts_empty")
    run_running_word_count(spark, _topic(tables), out, cp, "keep_empty")
    return spark.read.parquet(out)


RUNNING_WORD_COUNT_KEEP_EMPTY_SQL = """
WITH m AS (SELECT DISTINCT topic_partition, msg_offset, sentence FROM sentences),
w AS (SELECT unnest(string_split(sentence, ' ')) AS word FROM m),
c AS (SELECT word, count(*) AS total FROM w GROUP BY word)
SELECT word, unnest(range(1, total + 1)) AS n FROM c
"""


def _word_counts(spark: SparkSession, tables: str) -> DataFrame:
    checkpoint = scratch_path(spark, "stream_word_counts")
    run_stream_word_count(spark, _topic(tables), checkpoint)
    return st.read_counts(spark, checkpoint)


def stream_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """The final ``(word, n)`` state of the continuously maintained word counts."""
    return _word_counts(spark, tables).select("word", "n")


STREAM_WORD_COUNT_SQL = _UNIQUE_SENTENCES_SQL + "SELECT word, count(*) AS n FROM (SELECT unnest(toks) AS word FROM t) GROUP BY word"


def query_word_counts(spark: SparkSession, tables: str, queries: list[str] | None = None) -> DataFrame:
    """Summed counts of each query's words, read from the committed word counts."""
    asked = spark.createDataFrame([(q,) for q in (queries or DEFAULT_QUERIES)], "query string")
    return st.query_totals(_word_counts(spark, tables), asked)


def _sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


QUERY_WORD_COUNTS_SQL = _UNIQUE_SENTENCES_SQL + f""",
counts AS (SELECT word, count(*) AS n FROM (SELECT unnest(toks) AS word FROM t) GROUP BY word),
q AS (SELECT unnest([{", ".join(_sql_text(x) for x in DEFAULT_QUERIES)}]) AS query),
w AS (SELECT query,
             unnest(CASE WHEN query = '' THEN [''] WHEN rtrim(query, ' ') = '' THEN []
                         ELSE string_split(rtrim(query, ' '), ' ') END) AS word FROM q),
hits AS (SELECT w.query, sum(c.n) AS total FROM w JOIN counts c ON c.word = w.word GROUP BY w.query)
SELECT q.query, CAST(coalesce(hits.total, 0) AS BIGINT) AS total FROM q LEFT JOIN hits ON hits.query = q.query
"""


def archive_sentence_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The archive of the sentence topic, read back as ``line`` rows."""
    out, cp = _fresh(spark, "archive")
    run_archive_sentences(spark, _topic(tables), out, cp)
    return read_archive(spark, out)


ARCHIVE_SENTENCE_STREAM_SQL = """
SELECT category || ',' || sentence AS line FROM (SELECT DISTINCT topic_partition, msg_offset, category, sentence
                                                 FROM sentences)
"""


def hourly_top_words(spark: SparkSession, tables: str) -> DataFrame:
    """The ten most frequent words of every hour, by the time the messages were produced."""
    table, checkpoint = _fresh(spark, "hourly_top_words")
    run_hourly_top_words(spark, _topic(tables), table, checkpoint)
    return read_snapshot(spark, table)


HOURLY_TOP_WORDS_SQL = """
WITH m AS (SELECT DISTINCT topic_partition, msg_offset, sentence, produced_at FROM sentences),
w AS (SELECT date_trunc('hour', produced_at) AS hour, unnest(regexp_extract_all(sentence, '[^ \\t\\r\\n\\f\\v]+')) AS word FROM m),
c AS (SELECT hour, word, count(*) AS n FROM w GROUP BY hour, word),
r AS (SELECT hour, row_number() OVER (PARTITION BY hour ORDER BY n DESC, word) AS position, word, n FROM c)
SELECT hour, CAST(position AS INTEGER) AS position, word, n FROM r WHERE position <= 10
"""


def log_error_incidents(spark: SparkSession, tables: str) -> DataFrame:
    """Per host, bursts of errors without a pause of more than ten minutes, from the log stream."""
    checkpoint = scratch_path(spark, "log_error_incidents")
    run_log_error_incidents(spark, _topic(tables, "log_lines"), checkpoint)
    return incidents.read_incidents(spark, checkpoint)


LOG_ERROR_INCIDENTS_SQL = f"""
WITH l AS (SELECT any_value(host) AS host, any_value(line) AS line FROM log_lines GROUP BY file_name, line_no),
e AS (SELECT host, TRY_CAST(replace(line[1:23], ',', '.') AS TIMESTAMP) AS logged_at, CAST(line[25:29] = 'FATAL' AS INTEGER) AS fatal
      FROM l WHERE regexp_matches(line, '{incidents.ERROR_START}')),
s AS (SELECT *, coalesce(logged_at - lag(logged_at) OVER (PARTITION BY host ORDER BY logged_at) > INTERVAL 10 MINUTE, true) AS starts
      FROM e WHERE logged_at IS NOT NULL),
i AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY host ORDER BY logged_at) AS incident FROM s)
SELECT host, min(logged_at) AS started_at, max(logged_at) AS ended_at, count(*) AS errors, CAST(sum(fatal) AS BIGINT) AS fatal
FROM i GROUP BY host, incident
"""
