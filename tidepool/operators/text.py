"""Text and log analytics: word counts, grep, log search, inverted index and TF-IDF.

All tokenization is done with JVM-side array expressions (``tidepool.functions.tokens``)
followed by ``explode``; counting is a hash aggregate with a map-side partial step, so a
very frequent word is pre-counted in every task before the shuffle and never gathers its
occurrences in one place. Terms per document are counted where the document's text is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.porter import stem_column
from tidepool.functions.text import STOP_WORDS, analyzed_words, kept_terms
from tidepool.operators.extend import last_known
from tidepool.session import stored
from tidepool.functions.tokens import (
    BLANKS_SPACE_TAB_FF_VT,
    decode_utf8,
    escaped_tokens,
    single_space_tokens,
    space_tokens,
    split_fields,
    split_lines,
    whitespace_tokens,
)


def file_lines(files: DataFrame, contents: str = "contents", keep: list[str] | None = None) -> DataFrame:
    """One row per line of each file's UTF-8 contents (LF, CRLF or CR terminators)."""
    return files.select(*(keep or []), F.explode(split_lines(decode_utf8(contents))).alias("line"))


def count_tokens(lines: DataFrame, token_array: Column, needle: str | None = None,
                 line: str = "line") -> DataFrame:
    """``(word, n)``: occurrences of each token; optionally only tokens containing ``needle``.

    ``needle`` is a literal, case-sensitive substring, never a pattern. Every token is a
    piece of its line, so lines without the needle are dropped before tokenizing.
    """
    if needle is not None:
        if needle == "":
            raise ValueError("needle must be non-empty")
        lines = lines.where(F.col(line).contains(F.lit(needle)))
    words = lines.select(F.explode(token_array).alias("word"))
    if needle is not None:
        words = words.where(F.col("word").contains(F.lit(needle)))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count(lines: DataFrame, line: str = "line") -> DataFrame:
    """Case-sensitive counts of maximal runs of non-space characters."""
    return count_tokens(lines, space_tokens(line))


def single_space_word_count(lines: DataFrame, line: str = "line") -> DataFrame:
    """Counts of tokens split at every single space, the empty token included."""
    return count_tokens(lines, single_space_tokens(line))


def escaped_word_count(lines: DataFrame, line: str = "line", needle: str | None = None) -> DataFrame:
    """Counts of tokens split at unescaped spaces (backslash escapes stay in tokens)."""
    return count_tokens(lines, escaped_tokens(line), needle, line)


def words_by_frequency(lines: DataFrame, line: str = "line", blanks: str = BLANKS_SPACE_TAB_FF_VT) -> DataFrame:
    """Whitespace word counts as ``(n, word)`` in ascending count order, ties by word.

    Counting and the global sort are one plan: the sort range-partitions the (small)
    counted rows, with no intermediate files between the two steps.
    """
    counted = count_tokens(lines, whitespace_tokens(line, blanks))
    return counted.select("n", "word").orderBy("n", "word")


def search_lines(lines: DataFrame, needle: str, once: bool = False, line: str = "line",
                 order_by: list[str] | None = None) -> DataFrame:
    """Lines with a token containing ``needle``, keyed by their first and third tokens.

    Tokens come from splitting at every single space. By default a line is reported once
    per matching token; with ``once`` it is reported once. Rows are ordered by ``day`` and
    ``level``, then by ``order_by`` columns when given: extra tie-breakers keep a very
    common (day, level) pair from landing in one sort partition.
    """
    if needle == "":
        raise ValueError("needle must be non-empty")
    # A token is a piece of its line: lines without the needle cannot match.
    lines = lines.where(F.col(line).contains(F.lit(needle)))
    toks = single_space_tokens(line)
    keyed = lines.select(
        "*",
        F.get(toks, 0).alias("day"),
        F.get(toks, 2).alias("level"),
        toks.alias("_tokens"),
    )
    if once:
        hits = keyed.where(F.exists("_tokens", lambda t: t.contains(F.lit(needle))))
    else:
        hits = keyed.select(
            "*", F.explode(F.filter("_tokens", lambda t: t.contains(F.lit(needle)))).alias("_hit")
        )
    ordered = hits.orderBy("day", "level", *(order_by or []))
    return ordered.select("day", "level", F.col(line).alias("line"))


def keyword_postings(lines: DataFrame, line: str = "line") -> DataFrame:
    """``(term, url, n)`` from ``url,term,term,...`` lines.

    Lines are split at every comma with trailing empty fields dropped; inner empty fields
    are the empty term. Terms are taken exactly (case kept, no trimming); every occurrence
    of a term adds its line's URL once.
    """
    fields = split_fields(line, ",")
    pairs = lines.select(
        F.get(fields, 0).alias("url"),
        F.explode(F.slice(fields, 2, F.greatest(F.size(fields) - 1, F.lit(0)))).alias("term"),
    )
    return pairs.groupBy("term", "url").agg(F.count(F.lit(1)).alias("n"))


def inverted_index(postings: DataFrame) -> DataFrame:
    """``(term, urls)``: each term's URLs sorted by code point, duplicates kept.

    The list is built from the pre-counted postings (one struct per distinct URL, then
    repeated ``n`` times), so repeated URLs are collapsed on the map side before the
    per-term gather.
    """
    grouped = postings.groupBy("term").agg(F.sort_array(F.collect_list(F.struct("url", "n"))).alias("p"))
    return grouped.select(
        "term", F.flatten(F.transform("p", lambda x: F.array_repeat(x["url"], x["n"].cast("int")))).alias("urls")
    )


def term_counts(docs: DataFrame, doc: str = "filename", contents: str = "contents",
                stop_words: list[str] | tuple[str, ...] = tuple(STOP_WORDS)) -> DataFrame:
    """``(term, doc, n)``: occurrences of each kept term in each document.

    Each text is shuffled once, to the task of its document: the texts are smaller than rows of
    term, document and count. One sort then counts the terms, and totals per document need no
    further shuffle.
    """
    texts = docs.select(F.col(doc).alias("doc"), F.col(contents).alias("contents")).repartition("doc")
    terms = texts.select("doc", F.explode(kept_terms(decode_utf8("contents"), stop_words)).alias("term"))
    same = Window.partitionBy("doc", "term").orderBy("term")
    all_same = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counted = terms.select("term", "doc", F.count(F.lit(1)).over(all_same).alias("n"), F.row_number().over(same).alias("_nth"))
    return counted.where("_nth = 1").drop("_nth")


def materialized_term_counts(docs: DataFrame, **options) -> DataFrame:
    """Term counts with ``doc_total``, written once to the session's shared checkpoint folder.

    TF-IDF reads the counts twice (for scores and document frequency); the reliable checkpoint
    keeps the corpus from being tokenized twice, cuts the lineage and survives the loss of
    executors. The totals are added first, while each document is still in one task.
    """
    from tidepool.session import shared_dir

    shared_dir(docs.sparkSession)
    return document_totals(term_counts(docs, **options)).checkpoint(eager=True)


def document_totals(counts: DataFrame) -> DataFrame:
    """Attach ``doc_total``, the document's number of kept term occurrences.

    The window partition of a document holds one row per distinct term of that document,
    which the vocabulary bounds.
    """
    return counts.select("term", "doc", "n", F.sum("n").over(Window.partitionBy("doc")).alias("doc_total"))


def document_frequency(counts: DataFrame) -> DataFrame:
    """``(term, df)``: number of documents holding each term (a partial aggregate)."""
    return counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def tf_idf(counts: DataFrame, total_docs: int) -> DataFrame:
    """``(term, doc, score)`` with ``score = (n / doc_total) * log10(N / df)``, unsmoothed.

    ``total_docs`` (N) counts every document, including those with no kept term. A term
    found in every document scores 0 and is kept. Document frequency is an aggregate
    stored and joined back by term. Adaptive execution splits a term found in most documents
    over several tasks, which it could not do next to an aggregate.
    ``counts`` is used twice; pass a materialized table (see ``materialized_term_counts``)
    so the corpus is tokenized once.
    """
    totals = counts if "doc_total" in counts.columns else document_totals(counts)
    freq = stored(document_frequency(counts), "document_frequency")
    scored = totals.join(freq, "term")
    score = (F.col("n") / F.col("doc_total")) * F.log10(F.lit(float(total_docs)) / F.col("df"))
    return scored.select("term", "doc", score.alias("score"))


def document_keywords(scores: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` terms of each document with the largest scores, rounded to eight decimals, ties by term."""
    rounded = scores.select("doc", "term", F.round("score", 8).alias("score"))
    position = F.row_number().over(Window.partitionBy("doc").orderBy(F.col("score").desc(), "term"))
    return rounded.select("doc", position.alias("position"), "term", "score").where(F.col("position") <= k)


# Lines of one log file that one task handles together.
BLOCK_LINES = 100_000
RECORD_START = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3} [A-Z]+ "


def log_records(lines: DataFrame, levels: tuple[str, ...] = ("ERROR", "FATAL"), block_lines: int = BLOCK_LINES) -> DataFrame:
    """Records of these levels, put together from the physical lines of each log file.

    A record starts at a line with a valid time and a level; the lines up to the next start
    belong to it. ``exception`` is its second line and ``more_lines`` counts those after the
    first. Lines before a file's first start, and repeated lines, are left out. A file is cut into
    blocks of ``block_lines`` lines for many tasks, and a record may run over several of them.
    """
    time = F.replace(F.substring("line", 1, 23), F.lit(","), F.lit(".")).try_cast("timestamp_ntz")
    starts = F.col("line").rlike(RECORD_START) & time.isNotNull()
    blocks = lines.withColumn("block", F.floor(F.col("line_no") / block_lines))
    placed = last_known(blocks, "file_name", "block", "line_no", F.when(starts, F.col("line_no")), "first_no")
    # Copies of a line share its block, so they go without another shuffle.
    placed = placed.dropDuplicates(["file_name", "block", "line_no"])
    later = F.when(F.col("line_no") > F.col("first_no"), F.col("line_no"))
    records = placed.where("first_no is not null").groupBy("file_name", "first_no").agg(
        F.min_by("host", "line_no").alias("host"), F.min_by("line", "line_no").alias("line"),
        F.min_by("line", later).alias("exception"), F.count(later).alias("more_lines"))
    level = F.regexp_extract("line", "^.{24}([A-Z]+) ", 1)
    return records.withColumn("level", level).where(F.col("level").isin(*levels)).select(
        "host", "file_name", F.col("first_no").alias("line_no"), time.alias("logged_at"), "level",
        F.substr("line", F.length("level") + 26).alias("message"), "exception", "more_lines")


def error_kinds(records: DataFrame) -> DataFrame:
    """Errors whose messages differ only in their numbers, counted together.

    ``kind`` is the message with each run of digits, and a minus sign before it, as one ``#``.
    """
    kind = F.regexp_replace("message", "-?[0-9]+", "#")
    return records.groupBy("level", kind.alias("kind")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("host").alias("hosts"),
        F.min("logged_at").alias("first_at"), F.max("logged_at").alias("last_at"))


def stemmed_word_count(docs: DataFrame, contents: str = "contents") -> DataFrame:
    """``(stem, n)``: corpus counts after English analysis and Porter stemming.

    Words are counted first (a partial aggregate); only the distinct vocabulary goes
    through the stemmer, and the counts are then summed again per stem.
    """
    words = docs.select(F.explode(analyzed_words(decode_utf8(contents))).alias("word"))
    vocabulary = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    stemmed = vocabulary.select(stem_column(F.col("word")).alias("stem"), "n")
    return stemmed.groupBy("stem").agg(F.sum("n").alias("n"))
