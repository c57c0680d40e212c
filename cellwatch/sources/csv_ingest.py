"""Reading delivered counter files: gzip CSV with fields bound by position.

Files have one header line whose names are ignored; fields follow the
table's declared column order, may be ``"``-quoted with doubled quotes
inside, and ``NULL``, ``null`` or an empty field mean null.

Every field is read as a string first and cast afterwards, so one bad value
rejects its line with a reason instead of silently turning into null or
dropping the row.  Lines are rejected (first reason wins) for:

* ``field_count``  - more or fewer fields than the table has columns,
* ``bad_value``    - a field fails its cast, or an integer has a fractional
  part other than ``.0``,
* ``null_key``, ``too_long``, ``not_finite`` - the table rules of
  :mod:`cellwatch.sources.validate`.

Gzip files cannot be split, so each file is one task; a table delivered as
many files loads in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DoubleType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

from cellwatch.schemas import schema_of
from cellwatch.sources.validate import reject_reason

NULL_TOKENS = ("NULL", "null", "")
CORRUPT = "_corrupt_record"


def read_raw_csv(spark: SparkSession, path: str | Sequence[str], table: str,
                 schema: StructType | None = None) -> DataFrame:
    """All fields of ``table`` as strings, plus the malformed line when the field count is off.

    ``schema`` overrides the declared shape of ``table``.
    """
    declared = schema or schema_of(table)
    raw_schema = StructType([StructField(f.name, StringType(), True) for f in declared.fields]
                            + [StructField(CORRUPT, StringType(), True)])
    return (spark.read.schema(raw_schema)
            .option("header", "true")
            .option("quote", '"')
            .option("escape", '"')
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT)
            .option("enforceSchema", "true")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(path if isinstance(path, str) else list(path)))


def normalize_nulls(df: DataFrame, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Turn every null token into a real null (the CSV reader knows only one)."""
    return df.select(*[F.when(~F.col(c).isin(*tokens), F.col(c)).alias(c) if c != CORRUPT
                       else F.col(c) for c in df.columns])


def _integer(s: Column) -> Column:
    whole = F.regexp_extract(s, r"^\s*([+-]?\d+)(\.0+)?\s*$", 1)
    return F.when(whole != "", whole).try_cast("bigint")


def _typed(s: Column, kind) -> Column:
    if isinstance(kind, LongType):
        return _integer(s)
    if isinstance(kind, DoubleType):
        return F.trim(s).try_cast("double")
    if isinstance(kind, TimestampNTZType):
        return F.trim(s).try_cast("timestamp_ntz")
    if isinstance(kind, DateType):
        return F.trim(s).try_cast("date")
    return s


def cast_and_split(raw: DataFrame, table: str, schema: StructType | None = None) -> DataFrame:
    """Typed columns plus ``reject_reason`` (null for lines that load)."""
    declared = schema or schema_of(table)
    norm = normalize_nulls(raw)
    typed = norm.select(*[_typed(F.col(f.name), f.dataType).alias(f.name) for f in declared.fields],
                        *[F.col(f.name).alias(f"_raw_{f.name}") for f in declared.fields],
                        F.col(CORRUPT))
    bad_value = None
    for f in declared.fields:
        failed = F.col(f"_raw_{f.name}").isNotNull() & F.col(f.name).isNull()
        bad_value = failed if bad_value is None else (bad_value | failed)
    table_rule = reject_reason(typed.select(*[f.name for f in declared.fields]), table)
    reason = (F.when(F.col(CORRUPT).isNotNull(), F.lit("field_count"))
               .when(bad_value, F.lit("bad_value"))
               .otherwise(table_rule))
    return typed.select(*[f.name for f in declared.fields], reason.alias("reject_reason"),
                        F.coalesce(F.col(CORRUPT),
                                   F.concat_ws(",", *[F.coalesce(F.col(f"_raw_{f.name}"), F.lit(""))
                                                      for f in declared.fields])).alias("raw_line"))


def ingest_csv(spark: SparkSession, path: str | Sequence[str], table: str,
               schema: StructType | None = None) -> DataFrame:
    """Typed, validated rows of delivered CSV files with ``reject_reason`` and ``raw_line``."""
    return cast_and_split(read_raw_csv(spark, path, table, schema), table, schema)


def accepted(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reject_reason").isNull()).drop("reject_reason", "raw_line")


def rejected(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reject_reason").isNotNull()).select("reject_reason", "raw_line")
