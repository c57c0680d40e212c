"""Writing result tables safely.

Two write patterns are used:

* ``replace_partitions`` overwrites only the date partitions present in the
  new data (dynamic partition overwrite), so a rerun for some days leaves
  every other day untouched and a rerun of the same input is idempotent.
* ``replace_table`` writes a complete new version into a fresh folder and
  then points the table's ``_current`` marker at it.  Readers resolve the
  marker, so they see either the old or the new version, never a half
  written one, and a failed write leaves the previous version in place.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from cellwatch.session import checkpoint_root


def default_location(spark: SparkSession, table: str, source_root: str) -> str:
    """Where a job stores ``table`` derived from the tables under ``source_root``."""
    tag = hashlib.sha1(source_root.encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/tables/{table}/{tag}"


def replace_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite the partitions of ``path`` that ``df`` covers; keep the others."""
    (df.hint("rebalance", partition_col).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_col)
       .parquet(path))


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, hpath


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder holding the live version of table ``path``, if any."""
    jvm, fs, _ = _hadoop_fs(spark, path)
    marker = jvm.org.apache.hadoop.fs.Path(f"{path}/_current")
    if not fs.exists(marker):
        return None
    stream = fs.open(marker)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        name = reader.readLine()
    finally:
        stream.close()
    return f"{path}/{name}"


def replace_table(df: DataFrame, path: str, partition_col: str | None = None) -> str:
    """Write ``df`` as a new version of table ``path`` and switch readers to it.

    The switch is a rename of a one-line marker file, which the file system
    performs atomically.  Older versions stay where they are; this function
    never deletes data.
    """
    spark = df.sparkSession
    name = f"v-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(f"{path}/{name}")
    jvm, fs, _ = _hadoop_fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}/_current.{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(name.encode("utf-8")))
    finally:
        out.close()
    marker = jvm.org.apache.hadoop.fs.Path(f"{path}/_current")
    ctx = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        marker.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    rename_opts = jvm.org.apache.hadoop.fs.Options.Rename
    overwrite = spark.sparkContext._gateway.new_array(rename_opts, 1)
    overwrite[0] = rename_opts.OVERWRITE
    ctx.rename(tmp, marker, overwrite)
    return f"{path}/{name}"


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """Read the live version of a table written by ``replace_table``."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no table version under {path}")
    return spark.read.parquet(version)
