"""KPI formulas as Spark Column expressions.

All of them are built-in expressions, so they run inside whole-stage codegen
and never leave the JVM.

Conventions used throughout the library:

* A success rate is a ratio of sums, ``100 * sum(successes) / sum(attempts)``,
  never a mean of per-sample ratios.  It is null when the attempt sum is null
  or zero, and it is neither rounded nor capped.
* Means skip nulls and NaN (a NaN gauge is a broken sample, not a value).
* Times are wall-clock ``TIMESTAMP_NTZ``; bucketing is done on the wall-clock
  fields, so no session time zone can shift a bucket.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Service targets and PRB severity thresholds of the operations team.
RRC_TARGET = 95.0          # connection setup success, percent, met at or above
PRB_TARGET = 70.0          # downlink PRB use, percent, met strictly below
AVAILABILITY_TARGET = 99.0  # cell availability, percent, met at or above
THROUGHPUT_TARGET = 10.0   # downlink throughput, Mbps, met at or above
PRB_WARNING = 70.0         # PRB above this is 'warning'
PRB_CRITICAL = 85.0        # PRB above this is 'critical'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: Column | str) -> Column:
    """The value, or null when it is NaN (nulls stay null)."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def mean(c: Column | str) -> Column:
    """Mean skipping nulls and NaN; null when no value is left."""
    return F.avg(finite(c))


def percent(successes: Column | str, attempts: Column | str) -> Column:
    """``100 * successes / attempts`` for one sample; null on zero attempts."""
    return F.try_divide(_col(successes) * F.lit(100.0), _col(attempts))


def rate(successes: Column | str, attempts: Column | str) -> Column:
    """Aggregate success rate: ``100 * sum(successes) / sum(attempts)``."""
    return percent(F.sum(_col(successes)), F.sum(_col(attempts)))


def nonneg(c: Column | str) -> Column:
    """Counter value with negative readings (counter wrap) counted as zero."""
    c = _col(c)
    return F.when(c < 0, F.lit(0)).otherwise(c)


def prb_severity(c: Column | str) -> Column:
    """'critical' above 85, 'warning' above 70, otherwise 'normal'.

    Null and NaN give null.  So 70 is normal, 70.5 and 85 are warning.
    """
    v = finite(c)
    return (F.when(v > PRB_CRITICAL, F.lit("critical"))
             .when(v > PRB_WARNING, F.lit("warning"))
             .when(v.isNotNull(), F.lit("normal")))


def target_flags(rrc_rate: Column, dl_prb: Column, availability: Column,
                 dl_throughput: Column, *, rrc_target: float = RRC_TARGET,
                 prb_target: float = PRB_TARGET,
                 availability_target: float = AVAILABILITY_TARGET,
                 throughput_target: float = THROUGHPUT_TARGET) -> dict[str, Column]:
    """The four service-target flags; a null or NaN input gives a null flag."""
    return {
        "rrc_ok": finite(rrc_rate) >= rrc_target,
        "prb_ok": finite(dl_prb) < prb_target,
        "availability_ok": finite(availability) >= availability_target,
        "throughput_ok": finite(dl_throughput) >= throughput_target,
    }


def clean_text(c: Column | str) -> Column:
    """Trimmed and upper-cased text, for labels typed in varying case."""
    return F.upper(F.trim(_col(c)))


def clean_key(c: Column | str) -> Column:
    """Identifier with surrounding blanks removed (case is significant)."""
    return F.trim(_col(c))


def hour_start(ts: Column | str) -> Column:
    """Wall-clock timestamp truncated to the hour, still TIMESTAMP_NTZ."""
    ts = _col(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def day_of(ts: Column | str) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(_col(ts))


def quarter_start(ts: Column | str) -> Column:
    return F.trunc(F.to_date(_col(ts)), "quarter")


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 wall-clock, as a long.

    Used as the ordering key of range frames and run detection, which need a
    number rather than a timestamp.
    """
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                            _col(ts))
