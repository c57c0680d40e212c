"""Column-level KPI arithmetic shared by every report."""

from cellwatch.functions.kpi import (
    AVAILABILITY_TARGET,
    PRB_CRITICAL,
    PRB_TARGET,
    PRB_WARNING,
    RRC_TARGET,
    THROUGHPUT_TARGET,
    clean_key,
    clean_text,
    day_of,
    epoch_micros,
    finite,
    hour_start,
    mean,
    nonneg,
    percent,
    prb_severity,
    quarter_start,
    rate,
    target_flags,
)

__all__ = [
    "AVAILABILITY_TARGET", "PRB_CRITICAL", "PRB_TARGET", "PRB_WARNING", "RRC_TARGET",
    "THROUGHPUT_TARGET", "clean_key", "clean_text", "day_of", "epoch_micros",
    "finite", "hour_start", "mean", "nonneg", "percent",
    "prb_severity", "quarter_start", "rate", "target_flags",
]
