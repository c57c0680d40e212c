"""Loading the network tables: validate, store typed tables, quarantine rejects.

Each table is read once and written once.  Valid and rejected rows go into
one new table version, told apart by its column ``load_status``, and the row
counts are gathered by ``DataFrame.observe`` during that same write.  The
column is no partition: Spark would sort each task's rows for that, and a task
holds a whole file where files cannot be split.  Readers use
:func:`read_loaded` and :func:`read_quarantine`, which skip the row groups
without such rows.  A new version replaces the old one atomically (see
:mod:`cellwatch.sources.store`), so a rerun replaces rather than appends and
a failed load leaves the previous version readable.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cellwatch.schemas import NETWORK_TABLES
from cellwatch.sources.store import read_current, replace_table
from cellwatch.sources.tables import read_table
from cellwatch.sources.validate import with_reject_reason

LOAD_REPORT_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("rows_read", LongType(), True),
    StructField("rows_loaded", LongType(), True),
    StructField("rows_rejected", LongType(), True),
    StructField("error", StringType(), True),
])


def store_checked(checked: DataFrame, path: str, name: str) -> dict[str, int]:
    """Write rows carrying ``reject_reason`` as a new version of table ``path``.

    Returns the rows read, loaded and rejected, counted in the same pass.
    """
    status = F.when(F.col("reject_reason").isNull(), F.lit("loaded")).otherwise(F.lit("rejected"))
    obs = Observation(f"load_{name}")
    observed = checked.withColumn("load_status", status).observe(
        obs, F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("reject_reason").isNull()).alias("rows_loaded"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rows_rejected"))
    replace_table(observed, path)
    got = obs.get
    return {k: int(got[k]) for k in ("rows_read", "rows_loaded", "rows_rejected")}


def read_loaded(spark: SparkSession, path: str) -> DataFrame:
    """The typed rows of a loaded table."""
    return (read_current(spark, path).where(F.col("load_status") == "loaded")
            .drop("load_status", "reject_reason", "raw_line"))


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The rejected rows of a loaded table, with their reason."""
    return read_current(spark, path).where(F.col("load_status") == "rejected").drop("load_status")


def load_tables(spark: SparkSession, src_root: str, out_root: str,
                manifest: Sequence[str] = NETWORK_TABLES,
                reader: Callable[[SparkSession, str, str], DataFrame] = read_table,
                parallel: int = 4) -> DataFrame:
    """Load every table of ``manifest`` from ``src_root`` into ``out_root``.

    Tables load as concurrent Spark jobs (``parallel`` at a time), so small
    inventory tables do not leave the cluster idle while a large fact table
    loads.  One table failing (missing or unreadable input, failed write) is
    reported with null counts and its error, and the others still load.
    Returns one report row per table.
    """
    def load_one(name: str) -> tuple:
        try:
            checked = reader(spark, src_root, name)
            if "reject_reason" not in checked.columns:  # a reader of raw files has judged its lines already
                checked = with_reject_reason(checked, name)
            counts = store_checked(checked, f"{out_root.rstrip('/')}/{name}", name)
            return (name, counts["rows_read"], counts["rows_loaded"], counts["rows_rejected"], None)
        except Exception as exc:
            return (name, None, None, None, f"{type(exc).__name__}: {exc}")

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        rows = list(pool.map(load_one, manifest))
    return spark.createDataFrame(rows, LOAD_REPORT_SCHEMA)


def load_delivery(spark: SparkSession, folder: str, out_root: str, files: Sequence[str], parallel: int = 4) -> DataFrame:
    """Load a delivery of ``TABLE.csv.gz`` files, each into the stored table of its name, and report on each.

    A file may be a folder of files.  Lines that do not fit the table are kept
    with their reason (:func:`read_quarantine`).  A file that is missing or
    unreadable is reported as ``failed`` with null counts; its stored table
    stays as it was, and the others still load.  A repeated delivery replaces
    what the last one stored.
    """
    from cellwatch.sources.csv_ingest import ingest_csv

    end = ".csv.gz"
    report = load_tables(spark, folder, out_root, [file.removesuffix(end) for file in files],
                         lambda session, root, name: ingest_csv(session, f"{root.rstrip('/')}/{name}{end}", name), parallel)
    return report.select(F.concat("table_name", F.lit(end)).alias("file_name"), "table_name",
                         F.when(F.col("error").isNull(), "loaded").otherwise("failed").alias("status"),
                         F.col("rows_read").alias("lines_read"), "rows_loaded", "rows_rejected")


def reload_by_date(df: DataFrame, path: str, ts: str = "timestamp") -> DataFrame:
    """Replace table ``path`` with ``df`` plus ``event_date``, partitioned by it.

    Rows are dealt out by day, large days over several tasks, so that a day
    has few files.  Each task writes its rows in time order, so a file's row groups cover narrow time ranges and a time
    filter such as the trailing window skips the row groups before its
    bound instead of reading whole days.

    Returns the stored rows per ``event_date``, read back from the new version.
    """
    dated = df.withColumn("event_date", F.to_date(ts)).hint("rebalance", "event_date").sortWithinPartitions("event_date", ts)
    version = replace_table(dated, path, partition_col="event_date")
    stored = df.sparkSession.read.parquet(version)
    return stored.groupBy("event_date").agg(F.count(F.lit(1)).alias("rows_stored"))


def load_csv(spark: SparkSession, paths: str | Sequence[str], table: str, path: str) -> dict[str, int]:
    """Load delivered CSV files of ``table`` into table ``path``, quarantining bad lines.

    Lines read always equal lines loaded plus lines rejected.
    """
    from cellwatch.sources.csv_ingest import ingest_csv

    return store_checked(ingest_csv(spark, paths, table), path, table)
