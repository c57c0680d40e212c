"""Shared pieces of the streaming jobs: sources, event time, sinks, runs.

Sinks are exactly-once across restarts:

* append-only results use Spark's file sink, whose commit log records which
  files belong to the table, so a batch replayed after a crash never adds
  its rows twice;
* results that are revised as data arrives (window aggregates, hourly means)
  are written by ``foreachBatch`` into one folder per batch id, overwritten
  if that batch runs again; readers take the newest version of each key
  (:func:`latest_per_key`) or add up what the batches hold
  (:func:`all_batches`).  :func:`compact_batches` folds finished batches
  into one table, so that reading stays as cheap as the result is small.

State lives on the executors' disks (:func:`start_query`), so it may outgrow
their memory.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cellwatch.functions import epoch_micros
from cellwatch.schemas import schema_of
from cellwatch.sources.store import current_version, read_current, replace_table


COMPACTED = "_compacted"  # Spark skips such names when it lists the batches
AVAILABLE_NOW = {"availableNow": True}
STATE_STORE = "spark.sql.streaming.stateStore"
STATE_ON_DISK = {
    f"{STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}
_starting = Lock()


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, root: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Files of ``table`` under ``root`` as a stream, with the declared schema.

    The table may be a folder of Parquet files (new files are picked up as
    they land) or a single ``<table>.parquet`` file.
    """
    path = f"{root.rstrip('/')}/{table}.parquet"
    reader = spark.readStream.schema(schema_of(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(root)


def event_time(ts: str = "timestamp") -> Column:
    """Wall-clock TIMESTAMP_NTZ as an instant on the UTC time line.

    Watermarks and windows need a TIMESTAMP; reading the wall-clock fields as
    UTC keeps hour windows on wall-clock hours whatever the session zone.
    """
    return F.timestamp_micros(epoch_micros(ts))


def to_wall_clock(instant: Column) -> Column:
    """Inverse of :func:`event_time`: back to TIMESTAMP_NTZ."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def versioned_batches(path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` writer keeping every batch's rows under ``batch_id=N``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def start_query(spark: SparkSession, writer: DataStreamWriter, trigger: dict | None = None) -> StreamingQuery:
    """Start a stream that keeps its state in RocksDB, on disk with a bounded cache in memory.

    Spark's default store holds all state on the heap, which fails once the
    lateness allowed covers more rows than fit.  A query takes over the
    session's settings when it starts; those that the session has set itself
    stay, and a restarted query keeps the store of its checkpoint.
    """
    with _starting:
        added = {key: value for key, value in STATE_ON_DISK.items() if spark.conf.get(key, None) is None}
        try:
            for key, value in added.items():
                spark.conf.set(key, value)
            return writer.trigger(**(trigger or AVAILABLE_NOW)).start()
        finally:
            for key in added:
                spark.conf.unset(key)


def _newest_versions(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    w = Window.partitionBy(*keys)
    return (rows.withColumn("_newest", F.max("batch_id").over(w))
            .where(F.col("batch_id") == F.col("_newest")).drop("_newest"))


def _versions(spark: SparkSession, path: str) -> DataFrame:
    """The compacted rows, if any, and those of all later batches."""
    batches = spark.read.parquet(path)
    if current_version(spark, f"{path}/{COMPACTED}") is None:
        return batches
    compacted = read_current(spark, f"{path}/{COMPACTED}")
    # The last batch folded in is the newest of all its keys, so its id is there.
    done = compacted.agg(F.max("batch_id")).first()[0]
    return compacted.unionByName(batches.where(F.col("batch_id") > F.lit(-1 if done is None else done)))


def latest_per_key(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Rows of the newest batch that wrote each key (a revised-results table)."""
    return _newest_versions(_versions(spark, path), keys).drop("batch_id")


def all_batches(spark: SparkSession, path: str) -> DataFrame:
    """Rows of every batch (a table whose batches add up)."""
    return _versions(spark, path).drop("batch_id")


def compact_batches(spark: SparkSession, path: str, keys: Sequence[str],
                    merge: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Fold the finished batches under ``path`` into one table with the newest row of each key.

    Where batches add up, ``merge`` makes one row per key of theirs, with the
    largest ``batch_id``.
    May run beside the stream: the newest batch may still be written and is
    left out.  Readers switch to the compacted table at once and no longer open
    the batches in it.  Those folders stay; remove them by the storage's own
    retention rules.
    """
    rows = _versions(spark, path)
    newest = rows.agg(F.max("batch_id")).first()[0]
    if newest is not None:
        finished = rows.where(F.col("batch_id") < newest)
        replace_table(merge(finished) if merge else _newest_versions(finished, keys), f"{path}/{COMPACTED}")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
