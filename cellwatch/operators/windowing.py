"""Time filters anchored on the data rather than the clock."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _newest_rows(df: DataFrame, date_col: str) -> DataFrame:
    """The rows that can hold ``df``'s newest timestamp.

    When ``df`` carries ``date_col`` (the calendar day of the timestamp, as
    written by :func:`cellwatch.sources.loader.reload_by_date`), only the
    newest day can: its max comes from the partition values alone, and the
    filter on it prunes the scan to that one partition at run time.
    """
    if date_col not in df.columns:
        return df
    return df.where(F.col(date_col) >= df.select(F.max(date_col)).scalar())


def anchor_time(df: DataFrame, ts: str = "timestamp", date_col: str = "event_date") -> Column:
    """The newest timestamp of ``df`` as a scalar-subquery Column.

    It stays inside the query plan: Spark runs the one-column max as a
    subquery before the main scan, so nothing is collected by hand.  On a
    table partitioned by ``date_col`` the max reads the newest day only.
    """
    return _newest_rows(df, date_col).select(F.max(ts)).scalar()


def trailing_window(df: DataFrame, hours: int = 24, ts: str = "timestamp",
                    anchor: Column | _dt.datetime | None = None,
                    date_col: str = "event_date") -> DataFrame:
    """Rows from ``T - hours`` through ``T`` inclusive.

    ``T`` is the newest timestamp of ``df`` itself (taken before any other
    filter), or ``anchor`` when the caller already knows it.  Hourly data
    therefore gives ``hours + 1`` points.

    The lower bound is itself a scalar subquery, so the comparison reaches
    the Parquet scan as a pushed filter and skips row groups of older data.
    A table partitioned by ``date_col`` is pruned to the window's dates, and
    finding ``T`` reads only its newest day, so the work no longer grows
    with the table's history.
    """
    if anchor is None:
        lo = (_newest_rows(df, date_col)
              .select(F.timestamp_add("HOUR", F.lit(-hours), F.max(ts))).scalar())
        out = df.where(F.col(ts) >= lo)
    else:
        t = anchor if isinstance(anchor, Column) else F.lit(anchor).cast("timestamp_ntz")
        lo = F.timestamp_add("HOUR", F.lit(-hours), t)
        out = df.where((F.col(ts) >= lo) & (F.col(ts) <= t))
    if date_col in df.columns:
        out = out.where(F.col(date_col) >= F.to_date(lo))
    return out
