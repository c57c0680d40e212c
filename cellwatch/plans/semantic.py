"""The semantic model: named radio metrics by named dimensions.

This is what a question-answering front end calls: pick any metrics, any
dimensions, an optional trailing time range and filters, and get one lazy
aggregate.  The cell inventory is joined only when a site dimension or the
inventory metric is asked for.

Metrics (all ratios of sums or unweighted means, as in the reports):
``rrc_success_rate``, ``avg_dl_prb``, ``avg_ul_prb``, ``avg_dl_throughput``,
``avg_ul_throughput``, ``avg_availability``, ``ho_success_rate`` and
``total_sites`` (distinct inventory cells; the historical name is kept).

Dimensions: ``measurement_time`` and ``tech`` from the facts; ``cell_id``,
``site_id``, ``city`` and ``region`` from the inventory.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.functions import clean_text
from cellwatch.operators.joins import with_sites
from cellwatch.operators.partial import Mean, Metric, Rate, combine
from cellwatch.operators.windowing import trailing_window

FACT_METRICS: dict[str, Metric] = {
    "rrc_success_rate": Rate("rrc_success_rate", "rrc_connestabsucc", "rrc_connestabatt"),
    "avg_dl_prb": Mean("avg_dl_prb", "dl_prb_utilization"),
    "avg_ul_prb": Mean("avg_ul_prb", "ul_prb_utilization"),
    "avg_dl_throughput": Mean("avg_dl_throughput", "dl_throughput_mbps"),
    "avg_ul_throughput": Mean("avg_ul_throughput", "ul_throughput_mbps"),
    "avg_availability": Mean("avg_availability", "cell_availability"),
    "ho_success_rate": Rate("ho_success_rate", "handover_successes", "handover_attempts"),
}
INVENTORY_METRIC = "total_sites"
METRICS = (*FACT_METRICS, INVENTORY_METRIC)

FACT_DIMENSIONS = {"measurement_time": "timestamp", "tech": "technology"}
SITE_DIMENSIONS = ("site_id", "city", "region")
DIMENSIONS = (*FACT_DIMENSIONS, "cell_id", *SITE_DIMENSIONS)
# Dimensions whose spelling varies in the tables; metrics group and filter them trimmed and in upper case.
LABELS = ("tech", "city")

# Row-level facts the model exposes, under their model names.
FACTS = {
    "rrc_attempts": "rrc_connestabatt", "rrc_successes": "rrc_connestabsucc",
    "erab_rate": "erab_estabsuccrate", "dl_prb": "dl_prb_utilization",
    "ul_prb": "ul_prb_utilization", "availability": "cell_availability",
    "dl_throughput": "dl_throughput_mbps", "ul_throughput": "ul_throughput_mbps",
    "ho_attempts": "handover_attempts", "ho_successes": "handover_successes",
}


def select_facts(ran: DataFrame, names: Sequence[str] = tuple(FACTS)) -> DataFrame:
    """The model's row-level facts, renamed."""
    return ran.select(*[F.col(FACTS[n]).alias(n) for n in names])


def select_dimensions(ran: DataFrame, sites: DataFrame,
                      names: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Each fact row's model dimensions, under their model names.

    ``measurement_time`` and ``tech`` come from the facts, ``site_id``,
    ``city`` and ``region`` from the inventory through a left join on
    ``cell_id``, so every fact row stays (with null geography if its cell
    has no site row).  The inventory is read only when a site dimension is
    asked for.
    """
    unknown = [n for n in names if n not in DIMENSIONS]
    if unknown:
        raise ValueError(f"unknown dimensions {unknown}; choose from {DIMENSIONS}")
    site_cols = [n for n in names if n in SITE_DIMENSIONS]
    rows = with_sites(ran, sites, site_cols) if site_cols else ran
    return rows.select(*[F.col(FACT_DIMENSIONS[n]).alias(n) if n in FACT_DIMENSIONS else F.col(n)
                         for n in names])


def model_rows(ran: DataFrame, sites: DataFrame) -> DataFrame:
    """Every dimension and fact of the model for each fact row, values as stored."""
    rows = with_sites(ran, sites, list(SITE_DIMENSIONS))
    dims = [F.col(FACT_DIMENSIONS.get(n, n)).alias(n) for n in DIMENSIONS]
    return rows.select(*dims, *[F.col(source).alias(name) for name, source in FACTS.items()])


def _spelling(dim: str, column: str) -> Column:
    return clean_text(column) if dim in LABELS else F.col(column)


def _custom_metrics(ran: DataFrame, sites: DataFrame, aggs: list[Column], by: list[str],
                    where: dict[str, object], hours: int | None) -> DataFrame:
    """Caller aggregates over the filtered fact rows, one row per group."""
    unknown = [d for d in [*by, *where] if d not in DIMENSIONS]
    if unknown:
        raise ValueError(f"unknown dimensions {unknown}; choose from {DIMENSIONS}")
    facts = ran if hours is None else trailing_window(ran, hours)
    facts = facts.select("*", *[_spelling(dim, src).alias(dim) for dim, src in FACT_DIMENSIONS.items()])
    site_cols = [d for d in SITE_DIMENSIONS if d in {*by, *where}]
    if site_cols:
        facts = with_sites(facts, sites, site_cols)
    return _filter(facts, where).groupBy(*by).agg(*aggs)


def _filter(df: DataFrame, where: Mapping[str, object]) -> DataFrame:
    for dim, value in where.items():
        values = list(value) if isinstance(value, (list, tuple, set)) else [value]
        if dim in LABELS:
            values = [v.strip().upper() if isinstance(v, str) else v for v in values]
        df = df.where(F.col(dim).isin(*values))
    return df


def query_metrics(ran: DataFrame, sites: DataFrame, metrics: Sequence[str | Column] = METRICS,
                  by: Sequence[str] = (), where: Mapping[str, object] | None = None,
                  hours: int | None = None, having: Column | None = None) -> DataFrame:
    """Any set of model metrics by any set of dimensions.

    ``tech`` and ``city`` are compared, and returned, trimmed and in upper
    case.  ``where`` maps dimensions to a value or a list of values; ``hours``
    keeps the trailing window anchored on the newest sample; ``having``
    filters the aggregated rows.  Facts are combined per cell first, so the
    inventory join moves one row per cell and group.

    Besides the named metrics, ``metrics`` may hold a caller's own aliased
    aggregate Columns over the fact columns (for example
    ``F.max("dl_prb_utilization").alias("peak_dl_prb")``).  Such an
    aggregate need not split into per-cell parts, so it is computed in one
    pass over the same filtered fact rows and attached to its group.
    """
    strange = [m for m in metrics if isinstance(m, str) and m not in METRICS]
    if strange:
        raise ValueError(f"unknown metrics {strange}; choose from {METRICS}")
    sites = sites.withColumn("city", clean_text("city"))
    custom = [m for m in metrics if isinstance(m, Column)]
    metrics = [m for m in metrics if not isinstance(m, Column)]
    if custom:
        named = query_metrics(ran, sites, metrics, by, where, hours) if metrics else None
        extra = _custom_metrics(ran, sites, custom, list(by), dict(where or {}), hours)
        if named is None:
            out = extra
        elif by:
            out = named.join(extra, [named[d].eqNullSafe(extra[d]) for d in by], "left").select(
                named["*"], *[extra[c] for c in extra.columns if c not in by])
        else:
            row = extra.select(F.struct(*extra.columns).alias("_row")).scalar()
            out = named.select("*", *[row[c].alias(c) for c in extra.columns])
        return out.where(having) if having is not None else out
    where = dict(where or {})
    unknown = [d for d in [*by, *where] if d not in DIMENSIONS]
    if unknown:
        raise ValueError(f"unknown dimensions {unknown}; choose from {DIMENSIONS}")
    fact_metrics = [FACT_METRICS[m] for m in metrics if m in FACT_METRICS]
    wants_inventory = INVENTORY_METRIC in metrics
    used = {*by, *where}
    needs_sites = bool(used & set(SITE_DIMENSIONS)) or wants_inventory

    facts = ran if hours is None else trailing_window(ran, hours)
    facts = facts.select("*", *[_spelling(dim, src).alias(dim) for dim, src in FACT_DIMENSIONS.items()])
    fact_where = {d: v for d, v in where.items() if d in FACT_DIMENSIONS or d == "cell_id"}
    facts = _filter(facts, fact_where)
    fact_by = [d for d in by if d in FACT_DIMENSIONS]
    site_by = [d for d in by if d not in FACT_DIMENSIONS]

    per_cell = combine(facts, ["cell_id", *fact_by], fact_metrics)
    if needs_sites:
        dim = sites.select("cell_id", *SITE_DIMENSIONS, F.lit(True).alias("_in_inventory"))
        site_where = {d: v for d, v in where.items() if d in SITE_DIMENSIONS}
        per_cell = _filter(per_cell.join(dim, "cell_id", "left"), site_where)

    aggs = [m.final() for m in fact_metrics]
    only_site_dims = not (used & set(FACT_DIMENSIONS))
    if wants_inventory and not only_site_dims:
        aggs.append(F.count_distinct(F.when(F.col("_in_inventory"), F.col("cell_id")))
                    .alias(INVENTORY_METRIC))
    out = per_cell.groupBy(*by).agg(*aggs) if aggs else per_cell.select(*by).distinct()

    if wants_inventory and only_site_dims:
        # The inventory metric belongs to the site table: count every listed
        # cell, reporting or not, and attach it by group.
        inv = _filter(sites, where).groupBy(*[F.col(d).alias(f"_inv_{d}") for d in site_by]).agg(
            F.count_distinct("cell_id").alias(INVENTORY_METRIC))
        if by:
            cond = [F.col(d).eqNullSafe(F.col(f"_inv_{d}")) for d in by]
            joined = out.join(inv, cond, "full_outer")
            out = joined.select(*[F.coalesce(F.col(d), F.col(f"_inv_{d}")).alias(d) for d in by],
                                *[m.name for m in fact_metrics], INVENTORY_METRIC)
        else:
            out = out.select("*", inv.select(INVENTORY_METRIC).scalar().alias(INVENTORY_METRIC))
    ordered = [*by, *[m for m in metrics if m in out.columns]]
    out = out.select(*ordered)
    return out.where(having) if having is not None else out
