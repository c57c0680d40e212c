"""Row validation against the declared table shapes.

A row is rejected, with the first reason that applies, when

* ``null_key``   - a key column is null,
* ``too_long``   - a string is longer than its limit,
* ``not_finite`` - a double is NaN or infinite.

Validation is one projection: it adds a ``reject_reason`` column (null for
good rows), so callers split, count or store both kinds in a single pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from cellwatch.schemas import TABLE_KEYS, string_limit

REJECT_REASONS = ("null_key", "too_long", "not_finite")


def _any(conds: list[Column]) -> Column:
    if not conds:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in conds])


def reject_reason(df: DataFrame, table: str) -> Column:
    """The first rule the row breaks, or null when it is valid."""
    keys = [k for k in TABLE_KEYS.get(table, ()) if k in df.columns]
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, DoubleType)]
    null_key = _any([F.col(k).isNull() for k in keys])
    too_long = _any([F.length(c) > string_limit(c) for c in strings])
    not_finite = _any([F.isnan(c) | (F.abs(F.col(c)) == F.lit(float("inf"))) for c in doubles])
    return (F.when(null_key, F.lit("null_key"))
             .when(too_long, F.lit("too_long"))
             .when(not_finite, F.lit("not_finite")))


def with_reject_reason(df: DataFrame, table: str) -> DataFrame:
    return df.withColumn("reject_reason", reject_reason(df, table))


def valid_rows(df: DataFrame, table: str) -> DataFrame:
    """Rows that pass every rule, unchanged (repeats kept, nothing trimmed)."""
    return df.where(reject_reason(df, table).isNull())


def reject_counts(df: DataFrame, table: str) -> DataFrame:
    """Rejected rows per reason for one table."""
    return (with_reject_reason(df, table).where(F.col("reject_reason").isNotNull())
            .groupBy("reject_reason").agg(F.count(F.lit(1)).alias("rejected_rows"))
            .select(F.lit(table).alias("table_name"), F.col("reject_reason").alias("reason"),
                    "rejected_rows"))
