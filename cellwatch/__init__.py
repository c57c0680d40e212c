"""cellwatch: network-operations analytics for 4G/5G mobile networks on Spark.

The package turns raw radio, core and transport counters into KPIs, reports,
incident lists and live alerts.  Every function takes and returns Spark
DataFrames and stays lazy; nothing pulls fact rows to the driver.

Layout:
    functions/  Column-level KPI arithmetic (rates, means, severity, time buckets)
    sources/    table access, CSV ingest, validated loads and reloads
    operators/  reusable DataFrame operators (trailing windows, runs, top-k, ...)
    plans/      the reports and jobs built from those operators
    streaming/  Structured Streaming versions of the live KPIs and alerts
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
