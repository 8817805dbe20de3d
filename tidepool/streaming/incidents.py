"""Error incidents of a log stream: per host, bursts of errors without a long pause.

The state of a host is its list of incidents. A late error may lengthen an incident or join two,
so the list is right after every micro-batch, whatever the order of arrival.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidepool.streaming.sentences import read_state

LINE_SCHEMA = "host string, file_name string, line_no bigint, line string"
ERROR_START = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3} (ERROR|FATAL) "
PARTS = ["started", "ended", "errors", "fatal"]


def error_lines(lines: DataFrame) -> DataFrame:
    """``(host, file_name, line_no, at, fatal)`` of the lines that report an error, each once.

    Line numbers of errors are kept in the state to tell copies; with many errors use the RocksDB
    state store.
    """
    at = F.replace(F.substring("line", 1, 23), F.lit(","), F.lit(".")).try_cast("timestamp_ntz")
    errors = lines.where(F.col("line").rlike(ERROR_START)).select(
        "host", "file_name", "line_no", at.alias("at"), (F.substring("line", 25, 5) == "FATAL").cast("int").alias("fatal"))
    return errors.where("at is not null").dropDuplicates(["file_name", "line_no"])


def joined(incidents: np.ndarray, pause: int) -> np.ndarray:
    """Incidents after joining those that no longer pause than ``pause`` parts.

    Rows are start, end, errors and fatal errors; the result is in order of time.
    """
    incidents = incidents[incidents[:, 0].argsort(kind="stable")]
    reach = np.maximum.accumulate(incidents[:, 1])
    first = np.flatnonzero(np.append(True, incidents[1:, 0] > reach[:-1] + pause))
    return np.column_stack([incidents[first, 0], reach[np.append(first[1:], len(reach)) - 1], np.add.reduceat(incidents[:, 2:], first)])


def _bursts(pause: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Joins the errors of each batch, so that a host with very many sends few rows on."""

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = batch["at"].to_numpy().astype("datetime64[us]").astype(np.int64)
            for host, rows in batch.groupby("host", dropna=False).indices.items():
                one = np.column_stack([at[rows], at[rows], np.ones(len(rows), np.int64), batch["fatal"].to_numpy()[rows]])
                yield pd.DataFrame(joined(one, pause), columns=PARTS).assign(host=None if pd.isna(host) else host)

    return join


def _keep(pause: int) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    def keep(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = np.array(state.get, np.int64).T if state.exists else np.zeros((0, len(PARTS)), np.int64)
        for batch in batches:
            known = joined(np.vstack([known, batch[PARTS].to_numpy(np.int64)]), pause)
        state.update(tuple(column.tolist() for column in known.T))
        return iter(())

    return keep


def keep_incidents(errors: DataFrame, checkpoint: str, pause_minutes: float = 10, available_now: bool = True) -> StreamingQuery:
    """Keep the incidents of every host in the state of a query, for ``read_incidents``."""
    pause = round(pause_minutes * 60_000_000)
    # The projection hands the state operator Spark's own row format.
    bursts = errors.select("host", "at", "fatal").mapInPandas(_bursts(pause), "host string, started long, ended long, errors long, fatal long")
    bursts = bursts.select("host", "started", "ended", "errors", F.coalesce("fatal", F.lit(0)).alias("fatal"))
    kept = bursts.groupBy("host").applyInPandasWithState(
        _keep(pause), outputStructType="host string", stateStructType=", ".join(f"{p} array<long>" for p in PARTS),
        outputMode="append", timeoutConf=GroupStateTimeout.NoTimeout)
    writer = kept.writeStream.format("noop").outputMode("append").option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _time(micros: Column) -> Column:
    seconds = F.make_dt_interval(secs=micros.cast("decimal(20,0)") / F.lit(1_000_000))
    return F.lit("1970-01-01").cast("timestamp_ntz") + seconds


def read_incidents(spark: SparkSession, checkpoint: str) -> DataFrame:
    """``(host, started_at, ended_at, errors, fatal)`` as of the last committed micro-batch."""
    state = read_state(spark, checkpoint, "applyInPandasWithState")
    listed = state.select("key.host", F.inline(F.arrays_zip(*[F.col(f"value.groupState.{p}").alias(p) for p in PARTS])).alias(*PARTS))
    return listed.select("host", _time(F.col("started")).alias("started_at"), _time(F.col("ended")).alias("ended_at"), "errors", "fatal")
