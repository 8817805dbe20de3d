"""Structured Streaming jobs over a topic of keyed sentences.

The topic is read from its earliest offset. Here a folder source stands in for the
broker: ``read_topic`` streams Parquet files holding ``(topic_partition, msg_offset,
category, sentence, produced_at)`` rows, at most ``max_files_per_trigger`` per micro-batch.
With a Kafka connector on the classpath, ``read_kafka_topic`` gives the same columns.

A message is identified by ``(topic_partition, msg_offset)``; redelivered copies are
dropped by a streaming de-duplication whose state lives in the checkpoint, so a stop and
restart neither loses a message nor counts one twice. No watermark is used: the jobs
must keep every message however late it was produced. The state holds the offsets seen as
runs of consecutive ones, so it stays small however long a topic without gaps gets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidepool.functions.parsing import escape_line_ends
from tidepool.functions.tokens import BLANKS_WITH_CR_LF, keep_empty_tokens, single_space_tokens, whitespace_tokens
from tidepool.sources.snapshots import current_buckets, drop_superseded, read_snapshot, replace_buckets

MESSAGE_SCHEMA = "topic_partition int, msg_offset bigint, category string, sentence string, produced_at timestamp_ntz"
MESSAGE_KEY = ["topic_partition", "msg_offset"]

# Tasks that share the offsets of one topic partition: each takes every sixteenth offset, so
# that neighbouring messages spread and the offsets of one task still follow one another.
STRIPES = 16

# Largest run of consecutive counts emitted as one row before expansion; longer runs are
# cut so that a very frequent word's output is spread over many tasks.
RUN_CHUNK = 100_000
FILES_PER_BATCH = 1000
# Superseded rankings that a running stream leaves to readers that may still be at them.
RANKINGS_KEPT = 10


def read_topic(spark: SparkSession, folder: str, name_glob: str | None = None, max_files_per_trigger: int | None = None,
               schema: str = MESSAGE_SCHEMA) -> DataFrame:
    """Stream the message files of ``folder`` (optionally only names matching ``name_glob``).

    A micro-batch takes at most ``max_files_per_trigger`` files, ``FILES_PER_BATCH`` unless given.
    """
    reader = spark.readStream.schema(schema)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    return reader.option("maxFilesPerTrigger", max_files_per_trigger or FILES_PER_BATCH).parquet(folder)


def read_kafka_topic(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Stream a Kafka topic from its earliest offset as message rows (needs the connector)."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
    )
    return raw.select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("category"),
        F.col("value").cast("string").alias("sentence"),
        F.col("timestamp").cast("timestamp_ntz").alias("produced_at"),
    )


def _with_offsets(first: np.ndarray, last: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs ``first .. last`` of offsets after adding ``offsets``, none of which lies in a run."""
    first, last = np.sort(np.append(first, offsets)), np.sort(np.append(last, offsets))
    apart = first[1:] > last[:-1] + 1
    return first[np.append(True, apart)], last[np.append(apart, True)]


def _first_deliveries(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Messages of one stripe of a topic partition whose offsets are not in the state yet."""
    first, last = (np.array(x, np.int64) for x in (state.get if state.exists else ([], [])))
    for batch in batches:
        offset = batch["msg_offset"].to_numpy() // STRIPES
        run = np.searchsorted(first, offset, side="right") - 1
        seen = offset <= np.append(last, -1)[run]
        new = batch[~seen].drop_duplicates("msg_offset")
        if len(new):
            first, last = _with_offsets(first, last, np.unique(offset[~seen]))
            yield new.drop(columns="stripe")
    state.update((first.tolist(), last.tolist()))


def unique_messages(messages: DataFrame) -> DataFrame:
    """Drop redelivered copies of a message (same partition and offset)."""
    striped = messages.withColumn("stripe", F.pmod("msg_offset", F.lit(STRIPES)))
    return striped.groupBy("topic_partition", "stripe").applyInPandasWithState(
        _first_deliveries,
        outputStructType=messages.schema,
        stateStructType="first array<long>, last array<long>",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )


def sentence_words(messages: DataFrame) -> DataFrame:
    """``(topic_partition, msg_offset, pos, word)``: sentences split at single spaces.

    Leading and inner empty tokens are kept and trailing ones dropped; an empty sentence
    gives one empty token, a sentence of spaces none.
    """
    return messages.select(*MESSAGE_KEY, F.posexplode(single_space_tokens("sentence")).alias("pos", "word"))


def word_tokens(messages: DataFrame, splitter: str) -> DataFrame:
    """One ``word`` row per token occurrence, for the splitters of the running counts."""
    if splitter == "whitespace":
        tokens = whitespace_tokens("sentence", BLANKS_WITH_CR_LF)
    elif splitter == "keep_empty":
        tokens = keep_empty_tokens("sentence")
    elif splitter == "single":
        tokens = single_space_tokens("sentence")
    else:
        raise ValueError(f"unknown splitter: {splitter}")
    return messages.select(F.explode(tokens).alias("word"))


def _partial_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count words within one input partition before the shuffle to the state store."""
    totals: dict[str, int] = {}
    for batch in batches:
        for word, k in batch["word"].value_counts(sort=False).items():
            totals[word] = totals.get(word, 0) + int(k)
    if totals:
        yield pd.DataFrame({"word": list(totals), "k": list(totals.values())})


def _advance(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add this micro-batch's occurrences to the word's count; emit the new counts as runs."""
    (word,) = key
    seen = state.get[0] if state.exists else 0
    added = sum(int(b["k"].sum()) for b in batches)
    state.update((seen + added,))
    starts = list(range(seen + 1, seen + added + 1, RUN_CHUNK))
    ends = [min(s + RUN_CHUNK - 1, seen + added) for s in starts]
    yield pd.DataFrame({"word": [word] * len(starts), "first": starts, "last": ends})


def running_counts(words: DataFrame) -> DataFrame:
    """``(word, n)`` for every occurrence: a word seen ``c`` times yields ``n = 1 .. c``.

    Occurrences are pre-counted per input partition, the per-word state adds them up and
    emits runs ``first .. last`` of new counts, and the runs are spread over tasks before
    they are expanded, so a very common word is neither shipped nor expanded in one place.
    """
    # The projection turns the Arrow batches of the pandas step back into Spark's row
    # format before the state operator reads them.
    partial = words.mapInPandas(_partial_counts, "word string, k long").select(
        "word", F.coalesce(F.col("k"), F.lit(0)).alias("k")
    )
    runs = partial.groupBy("word").applyInPandasWithState(
        _advance,
        outputStructType="word string, first long, last long",
        stateStructType="count long",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    # The projection hands the shuffle Spark's own row format. Words spread the runs over
    # tasks, and the first count spreads the runs of one word; they are expanded there.
    runs = runs.select("word", "first", F.coalesce("last", "first").alias("last"))
    return runs.repartition("word", "first").select("word", F.explode(F.sequence("first", "last")).alias("n"))


def word_counts(words: DataFrame) -> DataFrame:
    """Running ``(word, n)`` totals; with update mode, one row per changed word per batch."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def keyed_records(messages: DataFrame) -> DataFrame:
    """``(key, value)`` records for a keyed sink: category and sentence, unchanged."""
    return messages.select(F.col("category").alias("key"), F.col("sentence").alias("value"))


def archive_line(messages: DataFrame) -> DataFrame:
    """``category,sentence`` text lines: a comma inside the sentence stays, a line end is escaped."""
    return messages.select(escape_line_ends(F.concat(F.col("category"), F.lit(","), F.col("sentence"))).alias("value"))


def hour_words(messages: DataFrame) -> DataFrame:
    """``(hour, word)`` of every word, by the clock hour in which its message was produced."""
    hours = messages.select(F.window("produced_at", "1 hour").start.alias("hour"), "sentence")
    return hours.select("hour", F.explode(whitespace_tokens("sentence", BLANKS_WITH_CR_LF)).alias("word"))


def top_words(counts: DataFrame, k: int) -> DataFrame:
    """``(hour, position, word, n)``: the ``k`` words of each hour with the greatest ``n``, ties by word."""
    greatest = counts.groupBy("hour", "word").agg(F.max("n").alias("n"))
    position = F.row_number().over(Window.partitionBy("hour").orderBy(F.desc("n"), "word"))
    return greatest.select("hour", position.alias("position"), "word", "n").where(F.col("position") <= k)


# ---------------------------------------------------------------- sinks


def append_to_files(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                    max_records_per_file: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append a stream to a file sink with its own checkpoint (exactly-once file output)."""
    writer = stream.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(path)


def keep_counts(counts: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep running counts in the state of a query below ``checkpoint``, for ``read_counts``."""
    writer = counts.writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_state(spark: SparkSession, checkpoint: str, operator: str) -> DataFrame:
    """Keys and values of a query's only ``operator``, as of its last committed micro-batch.

    The query may be running or stopped.
    """
    operators = spark.read.format("state-metadata").load(checkpoint)
    found = operators.where(F.col("operatorName") == operator).select("operatorId").first()
    return spark.read.format("statestore").option("operatorId", found.operatorId).load(checkpoint)


def read_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The counts kept by ``keep_counts``: one row per key, with its count ``n``."""
    state = read_state(spark, checkpoint, "stateStoreSave")
    return state.select("key.*", F.col("value.count").alias("n"))


def rank_into_table(counts: DataFrame, table: str, checkpoint: str, k: int = 10, available_now: bool = True) -> StreamingQuery:
    """Keep the ``top_words`` of running ``(hour, word, n)`` counts in a table, for ``read_snapshot``.

    Counts only grow. So the best of an hour are among its best so far and the words that changed
    in this micro-batch, and a batch replayed after a failure changes nothing. Only days with
    changed hours are rewritten.
    """
    made: list[int] = []

    def rank(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        day = F.date_format("hour", "yyyy-MM-dd")
        changed = top_words(batch, k).persist()
        known = [r.day for r in changed.select(day.alias("day")).distinct().collect() if r.day in current_buckets(spark, table)]
        best = changed.unionByName(read_snapshot(spark, table, known)) if known else changed
        made.append(replace_buckets(spark, table, top_words(best, k), day))
        made[:-RANKINGS_KEPT] = drop_superseded(spark, table, made[:-RANKINGS_KEPT])
        changed.unpersist()

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(rank)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def query_totals(counts: DataFrame, queries: DataFrame, query: str = "query") -> DataFrame:
    """``(query, total)``: each query's words (single-space split, repeats included) looked
    up in the counts; words without a count add nothing and a query without any gives 0."""
    words = queries.select(query, F.explode(single_space_tokens(query)).alias("word"))
    hits = words.join(counts.select("word", "n"), "word", "inner").groupBy(query).agg(F.sum("n").alias("total"))
    return queries.select(query).join(hits, query, "left").select(
        query, F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("total")
    )

