"""Session and scratch-location helpers.

Jobs that must write intermediate or final tables (keyed tables, archives, sketches,
checkpoints) write below the shared folder the cluster names in ``spark.checkpoint.dir``.
A local test session without that setting gets a fresh temporary folder instead; a
cluster session without it is refused, because a machine-local folder is not visible to
executors on other hosts.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"

# Starting points for large clusters: size shuffle partitions for roughly 200 MB each and
# let adaptive execution coalesce small ones and split skewed join partitions; read files
# in 256 MB splits; keep streaming state in RocksDB so it can exceed executor memory.
CLUSTER_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(200 << 20),
    "spark.sql.files.maxPartitionBytes": str(256 << 20),
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def get_session(app: str = "tidepool", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Return the active session or build one with the library's defaults."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (set for local sessions when missing)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        current = spark.sparkContext.getCheckpointDir()
        if current is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
    folder = tempfile.mkdtemp(prefix="tidepool-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused location below the shared folder, for one run of one job."""
    return f"{shared_dir(spark)}/tidepool/{name}-{uuid.uuid4().hex[:12]}"


def _written(df: DataFrame, name: str, partition_by: tuple[str, ...] = (), batch_rows: int | None = None) -> tuple[DataFrame, str]:
    spark = df.sparkSession
    path = scratch_path(spark, name)
    before = {SHUFFLE_CLEANUP: spark.conf.get(SHUFFLE_CLEANUP, "false"), BATCH_ROWS: spark.conf.get(BATCH_ROWS)}
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    spark.conf.set(BATCH_ROWS, str(batch_rows or before[BATCH_ROWS]))
    try:
        df.write.partitionBy(*partition_by).option("compression", "zstd").parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    location.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(location)
    return spark.read.schema(df.schema).parquet(path), path


def stored(df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` once as Parquet below the shared folder and read it back.

    Later steps start from the files, so nothing is computed twice and a lost executor costs
    no more than its running tasks. Filters on the ``partition_by`` columns skip whole files.
    What was shuffled for the table goes as soon as it is written, and its files when the Spark
    application ends.
    """
    return _written(df, name, partition_by)[0]


class Steps:
    """Tables stored on the way to a result, which may go before the application ends."""

    def __init__(self) -> None:
        self._made: dict[str, tuple[SparkSession, str]] = {}

    def store(self, df: DataFrame, name: str, batch_rows: int | None = None) -> DataFrame:
        """As :func:`stored`; a name is used once. Python functions in ``df`` get ``batch_rows`` rows at a time, if given."""
        table, path = _written(df, name, batch_rows=batch_rows)
        self._made[name] = df.sparkSession, path
        return table

    def drop(self, *names: str) -> None:
        """Delete tables that this object stored and that no later step reads."""
        for name in names:
            spark, path = self._made.pop(name)
            location = spark._jvm.org.apache.hadoop.fs.Path(path)
            location.getFileSystem(spark._jsc.hadoopConfiguration()).delete(location, True)
