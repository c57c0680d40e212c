"""Runnable jobs: each takes a session and the folder holding the tables.

A job reads the tables it needs from ``root`` (one Parquet dataset per
table, named after the table) and returns a lazy DataFrame.  Jobs that
store a table or keep streaming state write under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellwatch.plans import assurance as A
from cellwatch.plans import domains as D
from cellwatch.plans import models as MD
from cellwatch.plans import outages as O
from cellwatch.plans import quality as Q
from cellwatch.plans import relief as RL
from cellwatch.plans import reports as R
from cellwatch.plans import semantic as SM
from cellwatch.plans import service as SV
from cellwatch.plans import transport as X
from cellwatch.plans import trends as T
from cellwatch.schemas import NETWORK_TABLES
from cellwatch.session import stored
from cellwatch.sources.loader import load_tables, reload_by_date
from cellwatch.sources.store import default_location, replace_partitions
from cellwatch.sources.tables import Tables
from cellwatch.sources.validate import reject_counts, valid_rows
from cellwatch.streaming import jobs as S


def low_rrc_cells(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.low_rrc_cells(t.ran, t.sites)


def top_congested_sites(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.top_congested_sites(t.ran, t.sites)


def throughput_by_technology(spark: SparkSession, root: str) -> DataFrame:
    return R.throughput_by_technology(Tables(spark, root).ran)


def prb_by_region(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.prb_by_region(t.ran, t.sites)


def city_hourly_performance(spark: SparkSession, root: str, city: str = "Marvela") -> DataFrame:
    t = Tables(spark, root)
    return R.city_hourly_performance(t.ran, t.sites, city)


def low_availability_sites(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.low_availability_sites(t.ran, t.sites)


def network_kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.network_kpi_summary(t.ran, t.sites)


def kpis_by_region_technology(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.kpis_by_region_technology(t.ran, t.sites)


def prb_severity_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.prb_severity_counts(Tables(spark, root).ran)


def sample_target_flags(spark: SparkSession, root: str) -> DataFrame:
    return R.sample_target_flags(Tables(spark, root).ran)


def worst_cells_per_region(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.worst_cells_per_region(t.ran, t.sites)


def city_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.city_daily_kpis(t.ran, t.sites)


def region_hourly_kpis(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.region_hourly_kpis(t.ran, t.sites)


def handover_success_by_site(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.handover_success_by_site(t.ran, t.sites)


def daily_cell_downtime(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_cell_downtime(Tables(spark, root).ran)


def cell_busy_hour(spark: SparkSession, root: str) -> DataFrame:
    return R.cell_busy_hour(Tables(spark, root).ran)


def approx_reporting_cells(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.approx_reporting_cells(t.ran, t.sites)


def approx_reporting_changes(spark: SparkSession, root: str) -> DataFrame:
    """Cells that stopped or began reporting, from stored summaries per region and hour."""
    t = Tables(spark, root)
    return R.reporting_changes(stored(R.reporting_sketches(t.ran, t.sites), "reporting-sketches"))


def approx_throughput_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return R.approx_throughput_quantiles(Tables(spark, root).ran)


def latest_cell_status(spark: SparkSession, root: str) -> DataFrame:
    return R.latest_cell_status(Tables(spark, root).ran)


def silent_cells(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.silent_cells(t.ran, t.sites)


def qoe_score(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.qoe_score(t.ran, t.sites)


def site_map_layer(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.site_map_layer(t.ran, t.sites)


def grid_map_layer(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.grid_map_layer(t.ran, t.sites)


def sla_compliance(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.sla_compliance(t.ran, t.sites)


def cell_daily_kpis(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Compute the daily per-cell KPI table and store it partitioned by day.

    A rerun replaces exactly the days it covers.  Returns the stored rows.
    """
    df = R.cell_daily_kpis(Tables(spark, root).ran)
    out = out or default_location(spark, "cell_daily_kpis", root)
    replace_partitions(df, out, "day")
    return spark.read.parquet(out).select(*df.columns)


def enodeb_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    return D.enodeb_daily_kpis(Tables(spark, root)["enodeb_perf"])


def gnodeb_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    return D.gnodeb_daily_kpis(Tables(spark, root)["gnodeb_perf"])


def mme_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    return D.mme_daily_kpis(Tables(spark, root)["mme_perf"])


def sgw_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    return D.sgw_daily_kpis(Tables(spark, root)["sgw_perf"])


def pgw_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    return D.pgw_daily_kpis(Tables(spark, root).core)


def pgw_counter_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    return D.pgw_counter_daily_kpis(Tables(spark, root)["pgw_perf"])


def smf_counter_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    return D.smf_counter_daily_kpis(Tables(spark, root)["smf_perf"])


def amf_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    return D.amf_daily_kpis(Tables(spark, root)["amf_perf"])


def smf_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    return D.smf_daily_kpis(Tables(spark, root).core)


def upf_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    return D.upf_daily_kpis(Tables(spark, root)["upf_perf"])


def core_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    return D.core_daily_kpis(Tables(spark, root).core)


def transport_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    return D.transport_daily_kpis(Tables(spark, root).transport)


def conform_ran_facts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return D.conform_ran(t["enodeb_perf"], t["gnodeb_perf"])


def curated_ran_facts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return D.curated_ran_facts(t.ran, t["enodeb_perf"], t["gnodeb_perf"])


def conform_core_facts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return D.conform_core(t["mme_perf"], t["sgw_perf"], t["amf_perf"], t["upf_perf"])


def ran_source_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return D.ran_source_reconciliation(t.ran, t["enodeb_perf"], t["gnodeb_perf"])


def core_upf_volume_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return D.core_upf_volume_reconciliation(t.core, t["upf_perf"])


def core_node_health_by_vendor(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return D.core_node_health_by_vendor(t.core, t.elements)


def kpis_by_vendor_software(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return D.kpis_by_vendor_software(t.ran, t.sites, t.elements)


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return Q.table_counts({name: t[name] for name in NETWORK_TABLES})


def duplicate_ran_keys(spark: SparkSession, root: str) -> DataFrame:
    return Q.duplicate_ran_keys(Tables(spark, root).ran)


def unmatched_cells(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return Q.unmatched_cells(t.ran, t.sites)


def counter_sanity_violations(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return Q.counter_sanity_violations(t.ran, t.transport)


def cell_data_completeness(spark: SparkSession, root: str) -> DataFrame:
    return Q.cell_data_completeness(Tables(spark, root).ran)


def site_inventory_issues(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return Q.site_inventory_issues(t.sites, t.elements, t.transport)


def element_inventory_summary(spark: SparkSession, root: str) -> DataFrame:
    return Q.element_inventory_summary(Tables(spark, root).elements)


def interface_poll_completeness(spark: SparkSession, root: str) -> DataFrame:
    return Q.interface_poll_completeness(Tables(spark, root).transport)


def device_hourly_load(spark: SparkSession, root: str) -> DataFrame:
    return X.device_hourly_load(Tables(spark, root).transport)


def link_utilization_p95(spark: SparkSession, root: str) -> DataFrame:
    return X.link_utilization_p95(Tables(spark, root).transport)


def link_capacity_forecast(spark: SparkSession, root: str) -> DataFrame:
    return X.link_capacity_forecast(Tables(spark, root).transport)


def link_degradation_periods(spark: SparkSession, root: str) -> DataFrame:
    return X.link_degradation_periods(Tables(spark, root).transport)


def cell_backhaul_hourly(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return X.cell_backhaul_hourly(t.ran, t.sites, t.transport)


def availability_incidents(spark: SparkSession, root: str) -> DataFrame:
    return A.availability_incidents(Tables(spark, root).ran)


def ticket_incident_match(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return A.ticket_incident_match(t.tickets, A.availability_incidents(t.ran))


def incident_repair_times(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return A.incident_repair_times(A.availability_incidents(t.ran), t.sites, t.tickets)


def fault_correlation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return A.fault_correlation(t.ran, t.sites, t.transport)


def root_cause_links(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return A.root_cause_links(A.availability_incidents(t.ran), t.sites, t.transport)


def network_outage_events(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return O.network_outage_events(t.ran, t.sites, t.transport)


def outage_traffic_loss(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return O.outage_traffic_loss(t.ran, t.sites)


def end_to_end_service_health(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return SV.end_to_end_service_health(t.ran, t.sites, t.transport, t.core)


def missed_target_patterns(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return SV.missed_target_patterns(t.ran, t.sites, t.transport)


def load_relief_candidates(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return RL.load_relief_candidates(t.ran, t.sites)


def backhaul_failure_simulation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return RL.backhaul_failure_simulation(t.ran, t.sites)


def team_performance(spark: SparkSession, root: str) -> DataFrame:
    return A.team_performance(Tables(spark, root).tickets)


def ticket_backlog_daily(spark: SparkSession, root: str) -> DataFrame:
    return A.ticket_backlog_daily(Tables(spark, root).tickets)


def daily_prb_trend(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return T.daily_prb_trend(t.ran, t.sites)


def quarterly_growth(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return T.quarterly_growth(t.ran, t.sites)


def kpi_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    return T.kpi_level_shifts(Tables(spark, root).ran)


def throughput_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return T.throughput_anomalies(Tables(spark, root).ran)


def core_node_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return T.core_node_anomalies(Tables(spark, root).core)


def capacity_forecast(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return T.capacity_forecast(t.ran, t.sites)


def load_network_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate and store the twelve network tables; one report row per table."""
    out = out or default_location(spark, "network_tables", root)
    return load_tables(spark, root, out).select("table_name", "rows_read", "rows_loaded",
                                                "rows_rejected")


def reject_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    parts = [reject_counts(t[name], name) for name in NETWORK_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reload_ran_by_date(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Atomically replace the stored radio fact table with its valid rows, by date."""
    out = out or default_location(spark, "ran_performance_by_date", root)
    return reload_by_date(valid_rows(Tables(spark, root).ran, "ran_performance"), out)


stream_availability_incidents = S.stream_availability_incidents
stream_backhaul_fault_alerts = S.stream_backhaul_fault_alerts
stream_cell_kpis = S.stream_cell_kpis
stream_device_load = S.stream_device_load
stream_ingest_ran = S.stream_ingest_ran
stream_kpi_alerts = S.stream_kpi_alerts
stream_transport_loss_alerts = S.stream_transport_loss_alerts


def semantic_metric_query(spark: SparkSession, root: str) -> DataFrame:
    """Every model metric by region and technology over the last 24 hours."""
    t = Tables(spark, root)
    return SM.query_metrics(t.ran, t.sites, SM.METRICS, by=["region", "tech"], hours=24)


def semantic_model_rows(spark: SparkSession, root: str) -> DataFrame:
    """The semantic model's dimensions and facts for every radio sample, as stored."""
    t = Tables(spark, root)
    return SM.model_rows(t.ran, t.sites)


def cell_profile_clusters(spark: SparkSession, root: str) -> DataFrame:
    return MD.cell_profile_clusters(Tables(spark, root).ran)


def cell_prb_forecast(spark: SparkSession, root: str) -> DataFrame:
    return MD.cell_prb_forecast(Tables(spark, root).ran)


def kpi_anomaly_model(spark: SparkSession, root: str) -> DataFrame:
    return MD.kpi_anomaly_model(Tables(spark, root).ran)
