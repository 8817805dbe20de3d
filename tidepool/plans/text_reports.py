"""Text and log jobs over a folder of tables (``corpus_files``, ``log_lines``,
``page_keyword_lines``).

Each ``corpus_files`` row is one file (``filename``, binary ``contents``); every file
counts, including empty ones and names starting with ``_`` or ``.``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.functions.tokens import BLANKS_SPACE_TAB_FF_VT, BLANKS_WITH_CR
from tidepool.operators import text as ops
from tidepool.operators.extend import LIST_CHUNK, lists_in_chunks
from tidepool.sources.tables import read_table
from tidepool.sources.text_files import read_small_text_files

CORPUS_NEEDLE = "the"
LOG_NEEDLE = "disk"
LOG_TOKEN_NEEDLE = "blk_"


def _corpus(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "corpus_files")


def _corpus_lines(spark: SparkSession, tables: str) -> DataFrame:
    return ops.file_lines(_corpus(spark, tables))


def _log_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "log_lines")


# Lines of every corpus file, in SQL: split at LF, CRLF or CR; a final terminator starts
# no extra line and an empty file has none.
CORPUS_LINES_SQL = """
WITH t AS (SELECT filename, decode(contents) AS txt FROM corpus_files),
p AS (SELECT filename, txt, string_split_regex(txt, '\\r\\n|\\r|\\n') AS parts FROM t),
l AS (SELECT filename,
             CASE WHEN txt = '' THEN []
                  WHEN regexp_matches(txt, '[\\r\\n]$') THEN parts[1:len(parts) - 1]
                  ELSE parts END AS lines
      FROM p)
SELECT filename, unnest(lines) AS line FROM l
"""


def word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of every space-separated token over all corpus files."""
    return ops.word_count(_corpus_lines(spark, tables))


WORD_COUNT_SQL = f"""
WITH lines AS ({CORPUS_LINES_SQL}),
w AS (SELECT unnest(regexp_extract_all(line, '[^ ]+')) AS word FROM lines)
SELECT word, count(*) AS n FROM w GROUP BY word
"""


def word_count_single_space_split(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of tokens split at each single space, empty tokens included."""
    return ops.single_space_word_count(_corpus_lines(spark, tables))


WORD_COUNT_SINGLE_SPACE_SPLIT_SQL = f"""
WITH lines AS ({CORPUS_LINES_SQL}),
s AS (SELECT line, rtrim(line, ' ') AS body FROM lines),
toks AS (SELECT CASE WHEN line = '' THEN [''] WHEN body = '' THEN [] ELSE string_split(body, ' ') END AS t FROM s),
w AS (SELECT unnest(t) AS word FROM toks)
SELECT word, count(*) AS n FROM w GROUP BY word
"""


def small_files_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of tokens split at unescaped spaces over all corpus files."""
    return ops.escaped_word_count(_corpus_lines(spark, tables))


SMALL_FILE_TASK_BYTES = 50_000


def small_files_word_count_in_directory(spark: SparkSession, directory: str,
                                        bytes_per_task: int = SMALL_FILE_TASK_BYTES) -> DataFrame:
    """Escaped-space token counts over a directory of many small files, read together in
    tasks of about ``bytes_per_task`` bytes (every file counts, hidden and empty ones too)."""
    return ops.escaped_word_count(read_small_text_files(spark, directory, bytes_per_task))


def grep_token_count(spark: SparkSession, tables: str, needle: str = CORPUS_NEEDLE) -> DataFrame:
    """Counts of the (escaped-mode) tokens that contain ``needle``."""
    return ops.escaped_word_count(_corpus_lines(spark, tables), needle=needle)


def words_by_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """Whitespace word counts over the corpus in ascending count order."""
    return ops.words_by_frequency(_corpus_lines(spark, tables), blanks=BLANKS_SPACE_TAB_FF_VT)


WORDS_BY_FREQUENCY_SQL = f"""
WITH lines AS ({CORPUS_LINES_SQL}),
w AS (SELECT unnest(regexp_extract_all(line, '[^ \\t\\f\\v]+')) AS word FROM lines)
SELECT count(*) AS n, word FROM w GROUP BY word ORDER BY n, word
"""


def log_word_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """Whitespace word counts over the service logs in ascending count order."""
    return ops.words_by_frequency(_log_lines(spark, tables), blanks=BLANKS_WITH_CR)


LOG_WORD_FREQUENCY_SQL = """
WITH w AS (SELECT unnest(regexp_extract_all(line, '[^ \\t\\r\\f\\v]+')) AS word FROM log_lines)
SELECT count(*) AS n, word FROM w GROUP BY word ORDER BY n, word
"""


def log_token_grep(spark: SparkSession, tables: str, needle: str = LOG_TOKEN_NEEDLE) -> DataFrame:
    """Counts of escaped-mode log tokens that contain ``needle``."""
    return ops.escaped_word_count(_log_lines(spark, tables), needle=needle)


def log_search(spark: SparkSession, tables: str, needle: str = LOG_NEEDLE) -> DataFrame:
    """Log lines with a token containing ``needle``, once per matching token."""
    return ops.search_lines(_log_lines(spark, tables), needle, order_by=["file_name", "line_no"])


def log_search_once(spark: SparkSession, tables: str, needle: str = LOG_NEEDLE) -> DataFrame:
    """Log lines with a token containing ``needle``, each matching line once."""
    return ops.search_lines(_log_lines(spark, tables), needle, once=True, order_by=["file_name", "line_no"])


_LOG_TOKENS_SQL = """
WITH s AS (SELECT file_name, line_no, line, rtrim(line, ' ') AS body FROM log_lines),
t AS (SELECT file_name, line_no, line,
             CASE WHEN line = '' THEN [''] WHEN body = '' THEN [] ELSE string_split(body, ' ') END AS toks
      FROM s)
"""

LOG_SEARCH_SQL = _LOG_TOKENS_SQL + """
SELECT toks[1] AS day, CASE WHEN len(toks) >= 3 THEN toks[3] END AS level, line
FROM (SELECT *, unnest(toks) AS tok FROM t) WHERE contains(tok, 'disk')
"""

LOG_SEARCH_ONCE_SQL = _LOG_TOKENS_SQL + """
SELECT toks[1] AS day, CASE WHEN len(toks) >= 3 THEN toks[3] END AS level, line
FROM t WHERE len(list_filter(toks, lambda x: contains(x, 'disk'))) > 0
"""


def inverted_index_postings(spark: SparkSession, tables: str) -> DataFrame:
    """One row per (term, url) with the number of occurrences of the term on that URL's lines."""
    return ops.keyword_postings(read_table(spark, tables, "page_keyword_lines"))


_KEYWORD_PAIRS_SQL = """
WITH f AS (SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS fields FROM page_keyword_lines),
pairs AS (SELECT fields[1] AS url, unnest(fields[2:]) AS term FROM f)
"""

INVERTED_INDEX_POSTINGS_SQL = _KEYWORD_PAIRS_SQL + "SELECT term, url, count(*) AS n FROM pairs GROUP BY term, url"


def inverted_index(spark: SparkSession, tables: str) -> DataFrame:
    """For each keyword, the sorted list of page URLs that carry it (duplicates kept)."""
    return ops.inverted_index(inverted_index_postings(spark, tables))


INVERTED_INDEX_SQL = _KEYWORD_PAIRS_SQL + "SELECT term, list_sort(list(url)) AS urls FROM pairs GROUP BY term"


def inverted_index_chunks(spark: SparkSession, tables: str, size: int = LIST_CHUNK) -> DataFrame:
    """The keyword index with each keyword's list of URLs cut into numbered chunks of ``size``."""
    return lists_in_chunks(inverted_index_postings(spark, tables), "term", "url", "urls", size)


INVERTED_INDEX_CHUNKS_SQL = _KEYWORD_PAIRS_SQL + f""",
r AS (SELECT term, url, (row_number() OVER (PARTITION BY term ORDER BY url) - 1) // {LIST_CHUNK} AS chunk FROM pairs)
SELECT term, chunk, list_sort(list(url)) AS urls FROM r GROUP BY term, chunk
"""


def term_document_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of each kept term in each corpus document."""
    return ops.term_counts(_corpus(spark, tables))


_TERMS_SQL = """
WITH r AS (SELECT filename AS doc, unnest(regexp_extract_all(decode(contents), '[A-Za-z0-9_]+')) AS run
           FROM corpus_files),
k AS (SELECT doc, lower(run) AS term FROM r),
kept AS (SELECT doc, term FROM k
         WHERE regexp_full_match(term, '[a-z][a-z0-9]*')
           AND term NOT IN ('a', 'about', 'an', 'and', 'are', 'as', 'at', 'be', 'by', 'com', 'de', 'en', 'for',
                            'from', 'how', 'in', 'is', 'it', 'la', 'of', 'on', 'or', 'that', 'the', 'this', 'to',
                            'was', 'what', 'when', 'where', 'who', 'will', 'with', 'www')),
tc AS (SELECT term, doc, count(*) AS n FROM kept GROUP BY term, doc)
"""

TERM_DOCUMENT_COUNTS_SQL = _TERMS_SQL + "SELECT term, doc, n FROM tc"


def document_term_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Term counts per document with the document's total of kept terms."""
    return ops.document_totals(term_document_counts(spark, tables))


DOCUMENT_TERM_TOTALS_SQL = _TERMS_SQL + """
SELECT term, doc, n, CAST(sum(n) OVER (PARTITION BY doc) AS BIGINT) AS doc_total FROM tc
"""


def document_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """Number of documents that contain each kept term."""
    return ops.document_frequency(term_document_counts(spark, tables))


DOCUMENT_FREQUENCY_SQL = _TERMS_SQL + "SELECT term, count(*) AS df FROM tc GROUP BY term"


def tf_idf_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Unsmoothed TF-IDF per term and document; N counts every corpus file."""
    corpus = _corpus(spark, tables)
    total_docs = corpus.count()
    return ops.tf_idf(ops.materialized_term_counts(corpus), total_docs)


TF_IDF_SCORES_SQL = _TERMS_SQL + """,
tot AS (SELECT doc, sum(n) AS doc_total FROM tc GROUP BY doc),
dfreq AS (SELECT term, count(*) AS df FROM tc GROUP BY term),
nd AS (SELECT count(*) AS total FROM corpus_files)
SELECT tc.term, tc.doc, (tc.n / tot.doc_total) * log10(nd.total / dfreq.df) AS score
FROM tc JOIN tot USING (doc) JOIN dfreq USING (term), nd
"""


def stemmed_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Corpus word counts after English analysis and Porter stemming."""
    return ops.stemmed_word_count(_corpus(spark, tables))


def document_keywords(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ten terms that characterize each document best, by TF-IDF weight."""
    return ops.document_keywords(tf_idf_scores(spark, tables), k)


DOCUMENT_KEYWORDS_SQL = f"""
WITH s AS (SELECT doc, term, round(score, 8) AS score FROM ({TF_IDF_SCORES_SQL})),
r AS (SELECT doc, row_number() OVER (PARTITION BY doc ORDER BY score DESC, term) AS position, term, score FROM s)
SELECT * FROM r WHERE position <= 10
"""


def log_error_records(spark: SparkSession, tables: str) -> DataFrame:
    """Every error in the logs with its exception line and the length of its trace."""
    return ops.log_records(_log_lines(spark, tables))


LOG_ERROR_RECORDS_SQL = f"""
WITH l AS (SELECT any_value(host) AS host, file_name, line_no, any_value(line) AS line
           FROM log_lines GROUP BY file_name, line_no),
s AS (SELECT *, TRY_CAST(replace(line[1:23], ',', '.') AS TIMESTAMP) AS logged_at,
             regexp_matches(line, '{ops.RECORD_START}') AS shaped FROM l),
r AS (SELECT *, max(CASE WHEN shaped AND logged_at IS NOT NULL THEN line_no END)
                OVER (PARTITION BY file_name ORDER BY line_no) AS first_no FROM s),
n AS (SELECT *, lead(line) OVER w AS next_line, count(*) OVER (PARTITION BY file_name, first_no) - 1 AS more_lines
      FROM r WINDOW w AS (PARTITION BY file_name, first_no ORDER BY line_no)),
h AS (SELECT *, split_part(line, ' ', 3) AS level FROM n WHERE line_no = first_no)
SELECT host, file_name, line_no, logged_at, level, line[26 + length(level):] AS message, next_line, more_lines
FROM h WHERE level IN ('ERROR', 'FATAL')
"""


def log_error_kinds(spark: SparkSession, tables: str) -> DataFrame:
    """Which kinds of errors the services report, how often, from how many hosts, and since when."""
    return ops.error_kinds(log_error_records(spark, tables))


LOG_ERROR_KINDS_SQL = f"""
WITH errors AS ({LOG_ERROR_RECORDS_SQL})
SELECT level, regexp_replace(message, '-?[0-9]+', '#', 'g') AS kind, count(*) AS n, count(DISTINCT host) AS hosts,
       min(logged_at) AS first_at, max(logged_at) AS last_at
FROM errors GROUP BY ALL
"""
