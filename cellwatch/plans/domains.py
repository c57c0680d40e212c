"""KPIs of the raw per-technology counter tables, and the common fact shapes.

Raw counters arrive per equipment kind: eNodeB and gNodeB cells, MME, SGW,
PGW, AMF, SMF and UPF core nodes, and backhaul interfaces.  The daily KPI
reports aggregate each table by entity and day, or by any grouping passed
as ``by`` (an hour bucket, a vendor after an inventory join).  Gauges such
as attached devices or active sessions are averaged and maximised, never
summed over time; counters and volumes are summed; success rates are ratios of sums.

``conform_ran`` and ``conform_core`` rebuild the common radio and core fact
tables from the raw tables, and the reconciliation reports compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.functions import clean_text, day_of, finite, mean, nonneg, percent, rate

def _day() -> Column:
    return day_of("timestamp").alias("day")


def _count() -> Column:
    return F.count(F.lit(1))


Grouping = Sequence[str | Column] | None


def _keys(by: Grouping, *entity: str) -> list:
    """The grouping: ``by`` when given, else the entity's id columns and the day.

    ``by`` takes any column names or expressions, for example an hour bucket
    (``hour_start("timestamp").alias("hour")``) or, after a site join, a region.
    """
    return list(by) if by is not None else [*entity, _day()]


def enodeb_daily_kpis(enodeb: DataFrame, by: Grouping = None) -> DataFrame:
    """Daily 4G cell KPIs from raw eNodeB counters."""
    return enodeb.groupBy(*_keys(by, "cell_id")).agg(
        _count().alias("samples"),
        rate("rrc_connestabsucc", "rrc_connestabatt").alias("rrc_success_rate"),
        rate("s1sig_connestabsucc", "s1sig_connestabatt").alias("s1_success_rate"),
        rate("erab_estabinitsucc_nbr_qci", "erab_estabinitattnbr_qci").alias("erab_success_rate"),
        mean("dl_prb_utilization").alias("avg_dl_prb"),
        mean("dl_throughput_cell").alias("avg_dl_throughput"),
        mean("cell_availability").alias("avg_availability"),
        F.sum("x2_ho_execsuccnbr").alias("ho_successes"),
        F.sum("f1ap_pagingreceivednbr").alias("paging"))


def gnodeb_daily_kpis(gnodeb: DataFrame, by: Grouping = None) -> DataFrame:
    """Daily 5G cell KPIs from raw gNodeB counters."""
    return gnodeb.groupBy(*_keys(by, "cell_id")).agg(
        _count().alias("samples"),
        rate("rrc_connestabsucc", "rrc_connestabatt").alias("rrc_success_rate"),
        rate("ngap_pdusessresourcesetupsucc", "ngap_pdusessresourcesetupatt")
        .alias("pdu_setup_success_rate"),
        mean("rru_prb_used_dl").alias("avg_dl_prb"),
        mean("drb_uethpdl").alias("avg_dl_throughput"),
        mean("cell_availability").alias("avg_availability"),
        F.sum("qos_flows_estab_succ").alias("qos_flows"),
        F.sum("xn_ho_execsuccnbr").alias("ho_successes"),
        F.sum("f1ap_pagingreceivednbr").alias("paging"))


def mme_daily_kpis(mme: DataFrame, by: Grouping = None) -> DataFrame:
    """Daily 4G mobility management KPIs per MME."""
    return mme.groupBy(*_keys(by, "mme_id")).agg(
        rate("mm_attachsucc", "mm_attachatt").alias("attach_success_rate"),
        rate("mm_tau_succ", "mm_tau_att").alias("tau_success_rate"),
        rate("s6a_authinfosucc", "s6a_authinforeq").alias("auth_success_rate"),
        F.avg("mm_attachedues").alias("avg_attached_ues"),
        F.max("mm_attachedues").alias("max_attached_ues"),
        F.avg("cpu_load").alias("avg_cpu"),
        F.max("cpu_load").alias("max_cpu"),
        F.sum("paging_attempts").alias("paging_attempts"))


def sgw_daily_kpis(sgw: DataFrame, by: Grouping = None) -> DataFrame:
    """Daily 4G serving gateway KPIs per SGW."""
    return sgw.groupBy(*_keys(by, "sgw_id")).agg(
        F.avg("gtp_activetunnels").alias("avg_active_tunnels"),
        F.max("gtp_activetunnels").alias("max_active_tunnels"),
        F.avg("gtp_dl_throughput").alias("avg_dl_throughput"),
        F.avg("gtp_ul_throughput").alias("avg_ul_throughput"),
        F.sum("s1u_volume_dl").alias("s1u_dl_volume"),
        F.sum("s1u_volume_ul").alias("s1u_ul_volume"),
        F.sum("s5s8_volume_dl").alias("s5s8_dl_volume"))


def pgw_counter_daily_kpis(pgw: DataFrame, by: Grouping = None) -> DataFrame:
    """Daily 4G packet gateway KPIs per PGW from its raw counters, APN volume included."""
    return pgw.groupBy(*_keys(by, "pgw_id")).agg(
        rate("sm_pdnconnestabsucc", "sm_pdnconnestabatt").alias("connection_success_rate"),
        F.avg("sm_activepdnsessions").alias("avg_active_sessions"),
        F.max("sm_activepdnsessions").alias("max_active_sessions"),
        F.sum(finite("sgi_volume_dl")).alias("sgi_dl_volume"),
        F.sum(finite("sgi_volume_ul")).alias("sgi_ul_volume"),
        F.sum(finite("apn_data_volume")).alias("apn_volume"))


def smf_counter_daily_kpis(smf: DataFrame, by: Grouping = None) -> DataFrame:
    """Daily 5G session management KPIs per SMF from its raw counters, N4 sessions included."""
    return smf.groupBy(*_keys(by, "smf_id")).agg(
        rate("sm_pdusessestabsucc", "sm_pdusessestabatt").alias("pdu_session_success_rate"),
        rate("n4_sessestabsucc", "n4_sessestabreq").alias("n4_session_success_rate"),
        F.avg("sm_activepdusessions").alias("avg_active_sessions"),
        F.max("sm_activepdusessions").alias("max_active_sessions"))


def _gateway_sessions(core: DataFrame, node_type: str, rate_name: str,
                      by: Grouping = None) -> DataFrame:
    return (core.where(F.col("node_type") == node_type)
            .groupBy(*_keys(by, "node_id"))
            .agg(rate("session_establish_successes", "session_establish_attempts").alias(rate_name),
                 F.avg("active_sessions").alias("avg_active_sessions"),
                 F.max("active_sessions").alias("max_active_sessions"),
                 F.sum("dl_data_volume_gb").alias("dl_volume_gb"),
                 F.sum("ul_data_volume_gb").alias("ul_volume_gb")))


def pgw_daily_kpis(core: DataFrame, by: Grouping = None) -> DataFrame:
    """Daily 4G packet gateway KPIs per PGW, from the common core fact table."""
    return _gateway_sessions(core, "PGW", "session_success_rate", by)


def smf_daily_kpis(core: DataFrame, by: Grouping = None) -> DataFrame:
    """Daily 5G session management KPIs per SMF, from the common core fact table."""
    out = _gateway_sessions(core, "SMF", "pdu_session_success_rate", by)
    keys = out.columns[:len(_keys(by, "node_id"))]
    return out.select(*keys, "pdu_session_success_rate", "avg_active_sessions",
                      "max_active_sessions")


def amf_daily_kpis(amf: DataFrame, by: Grouping = None) -> DataFrame:
    """Daily 5G access and mobility KPIs per AMF."""
    return amf.groupBy(*_keys(by, "amf_id")).agg(
        rate("rm_regsucc", "rm_regatt").alias("registration_success_rate"),
        rate("mm_mobilityregupdatesucc", "mm_mobilityregupdateatt")
        .alias("mobility_update_success_rate"),
        F.avg("rm_registeredues").alias("avg_registered_ues"),
        F.max("rm_registeredues").alias("max_registered_ues"),
        F.avg("cpu_load").alias("avg_cpu"),
        F.max("cpu_load").alias("max_cpu"),
        F.sum("paging_attempts").alias("paging_attempts"))


def upf_daily_kpis(upf: DataFrame, by: Grouping = None) -> DataFrame:
    """Daily 5G user plane KPIs per UPF: volume, packets, packet size, throughput, loss."""
    out = upf.groupBy(*_keys(by, "upf_id")).agg(
        F.sum("gtp_n3_octets_dl").alias("dl_octets"),
        F.sum("gtp_n3_octets_ul").alias("ul_octets"),
        F.sum("gtp_n3_packets_dl").alias("dl_packets"),
        F.sum("gtp_n3_packets_ul").alias("ul_packets"),
        F.avg("n6_throughput_dl").alias("avg_n6_dl_throughput"),
        F.avg("n6_throughput_ul").alias("avg_n6_ul_throughput"),
        F.avg("packet_loss_rate_ul").alias("avg_ul_loss_rate"))
    keys = out.columns[:len(_keys(by, "upf_id"))]
    return out.select(*keys, "dl_octets", "ul_octets", "dl_packets", "ul_packets",
                      F.try_divide("dl_octets", "dl_packets").alias("avg_dl_packet_bytes"),
                      "avg_n6_dl_throughput", "avg_n6_ul_throughput", "avg_ul_loss_rate")


def core_daily_kpis(core: DataFrame, by: Grouping = None) -> DataFrame:
    """Daily KPIs per core node type (gateways carry the same traffic, so never mixed)."""
    return core.groupBy(*_keys(by, "node_type")).agg(
        rate("registration_successes", "registration_attempts").alias("registration_success_rate"),
        rate("session_establish_successes", "session_establish_attempts")
        .alias("session_success_rate"),
        F.avg("active_sessions").alias("avg_active_sessions"),
        F.avg("cpu_load").alias("avg_cpu"),
        F.max("cpu_load").alias("max_cpu"),
        F.avg("memory_utilization").alias("avg_memory"),
        F.sum("paging_attempts").alias("paging_attempts"),
        F.sum("dl_data_volume_gb").alias("dl_volume_gb"),
        F.sum("ul_data_volume_gb").alias("ul_volume_gb"))


def transport_daily_kpis(transport: DataFrame, by: Grouping = None) -> DataFrame:
    """Daily backhaul link KPIs per device interface."""
    return transport.groupBy(*_keys(by, "device_id", "interface_id")).agg(
        _count().alias("polls"),
        F.avg("bandwidth_utilization_in").alias("avg_util_in"),
        F.max("bandwidth_utilization_in").alias("max_util_in"),
        F.avg("bandwidth_utilization_out").alias("avg_util_out"),
        F.avg("latency_ms").alias("avg_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"),
        F.avg("jitter_ms").alias("avg_jitter_ms"),
        F.avg("packet_loss_percent").alias("avg_loss_pct"),
        F.max("packet_loss_percent").alias("max_loss_pct"),
        F.avg("cpu_load").alias("avg_cpu"),
        F.sum(nonneg("interface_discards_in")).alias("discards_in"),
        F.sum(nonneg("interface_errors_out")).alias("errors_out"))


# Column order of the common radio and core fact tables.
RAN_FACT_COLUMNS = (
    "timestamp", "cell_id", "technology", "rrc_connestabatt", "rrc_connestabsucc",
    "dl_prb_utilization", "ul_prb_utilization", "cell_availability", "dl_throughput_mbps",
    "ul_throughput_mbps", "handover_attempts", "handover_successes", "erab_estabsuccrate",
    "pdu_sessestabsuccrate")
CORE_FACT_COLUMNS = (
    "timestamp", "node_id", "node_type", "technology", "active_sessions", "cpu_load",
    "memory_utilization", "registration_attempts", "registration_successes",
    "session_establish_attempts", "session_establish_successes", "paging_attempts",
    "dl_data_volume_gb", "ul_data_volume_gb")
_FACT_TYPES = {
    "timestamp": "timestamp_ntz", "cell_id": "string", "node_id": "string", "node_type": "string",
    "technology": "string", "rrc_connestabatt": "bigint", "rrc_connestabsucc": "bigint",
    "handover_attempts": "bigint", "handover_successes": "bigint", "active_sessions": "bigint",
    "registration_attempts": "bigint", "registration_successes": "bigint",
    "session_establish_attempts": "bigint", "session_establish_successes": "bigint",
    "paging_attempts": "bigint",
}


def _shape(columns: tuple[str, ...], values: dict[str, Column]) -> list[Column]:
    """Columns in fact order with declared types; absent ones are typed nulls."""
    return [values.get(c, F.lit(None)).cast(_FACT_TYPES.get(c, "double")).alias(c) for c in columns]


def conform_ran(enodeb: DataFrame, gnodeb: DataFrame) -> DataFrame:
    """Radio fact rows in the common shape from raw 4G and 5G cell counters.

    Neither raw table counts handover attempts, so ``handover_attempts`` is null.
    """
    common = {c: F.col(c) for c in ("timestamp", "cell_id", "rrc_connestabatt",
                                    "rrc_connestabsucc", "cell_availability")}
    lte = enodeb.select(*_shape(RAN_FACT_COLUMNS, {
        **common, "technology": F.lit("4G"),
        "dl_prb_utilization": F.col("dl_prb_utilization"),
        "ul_prb_utilization": F.col("ul_prb_utilization"),
        "dl_throughput_mbps": F.col("dl_throughput_cell"),
        "ul_throughput_mbps": F.col("ul_throughput_cell"),
        "handover_successes": F.col("x2_ho_execsuccnbr"),
        "erab_estabsuccrate": percent("erab_estabinitsucc_nbr_qci", "erab_estabinitattnbr_qci"),
    }))
    nr = gnodeb.select(*_shape(RAN_FACT_COLUMNS, {
        **common, "technology": F.lit("5G"),
        "dl_prb_utilization": F.col("rru_prb_used_dl"),
        "ul_prb_utilization": F.col("rru_prb_used_ul"),
        "dl_throughput_mbps": F.col("drb_uethpdl"),
        "ul_throughput_mbps": F.col("drb_uethpul"),
        "handover_successes": F.col("xn_ho_execsuccnbr"),
        "pdu_sessestabsuccrate": percent("ngap_pdusessresourcesetupsucc",
                                         "ngap_pdusessresourcesetupatt"),
    }))
    return lte.unionByName(nr)


def curated_ran_facts(ran: DataFrame, enodeb: DataFrame, gnodeb: DataFrame) -> DataFrame:
    """One radio fact row per cell and time, from the best source that has it.

    Loaded facts come first, then the raw 4G and the raw 5G counters; ``source``
    tells ``fact`` from ``raw``.  Repeated and re-sent rows of one source are
    settled column by column: the largest value stays, nulls and NaN skipped.
    A column that the best source leaves open stays null.

    All sources meet in one aggregation.
    """
    keys, values = ["timestamp", "cell_id"], [c for c in RAN_FACT_COLUMNS if c not in ("timestamp", "cell_id")]
    raw = conform_ran(enodeb, gnodeb).withColumn("place", F.when(F.col("technology") == "4G", 1).otherwise(2))
    loaded = ran.select(*RAN_FACT_COLUMNS, F.lit(0).alias("place")).withColumn("technology", clean_text("technology"))
    rows = loaded.unionByName(raw)
    doubles = {f.name for f in rows.schema if f.dataType.simpleString() == "double"}

    def settled(name: str) -> Column:
        # The best source has the largest first field, and nulls are smallest in the second.
        value = finite(name) if name in doubles else F.col(name)
        return F.max(F.struct((-F.col("place")).alias("best"), value.alias("value")))["value"].alias(name)

    return rows.groupBy(*keys).agg(*map(settled, values), F.min("place").alias("place")).select(
        *RAN_FACT_COLUMNS, F.when(F.col("place") == 0, "fact").otherwise("raw").alias("source"))


def conform_core(mme: DataFrame, sgw: DataFrame, amf: DataFrame, upf: DataFrame,
                 pgw: DataFrame | None = None, smf: DataFrame | None = None) -> DataFrame:
    """Core fact rows in the common shape from the raw per-node-type counters.

    UPF octets become gigabytes (divided by 1e9).  PGW and SMF tables are
    mapped when supplied.
    """
    parts = [
        mme.select(*_shape(CORE_FACT_COLUMNS, {
            "timestamp": F.col("timestamp"), "node_id": F.col("mme_id"), "node_type": F.lit("MME"),
            "technology": F.lit("4G"), "active_sessions": F.col("mm_attachedues"),
            "registration_attempts": F.col("mm_attachatt"),
            "registration_successes": F.col("mm_attachsucc"),
            "cpu_load": F.col("cpu_load"), "paging_attempts": F.col("paging_attempts")})),
        sgw.select(*_shape(CORE_FACT_COLUMNS, {
            "timestamp": F.col("timestamp"), "node_id": F.col("sgw_id"), "node_type": F.lit("SGW"),
            "technology": F.lit("4G"), "active_sessions": F.col("gtp_activetunnels"),
            "dl_data_volume_gb": F.col("s1u_volume_dl"),
            "ul_data_volume_gb": F.col("s1u_volume_ul")})),
        amf.select(*_shape(CORE_FACT_COLUMNS, {
            "timestamp": F.col("timestamp"), "node_id": F.col("amf_id"), "node_type": F.lit("AMF"),
            "technology": F.lit("5G"), "active_sessions": F.col("rm_registeredues"),
            "registration_attempts": F.col("rm_regatt"),
            "registration_successes": F.col("rm_regsucc"),
            "cpu_load": F.col("cpu_load"), "paging_attempts": F.col("paging_attempts")})),
        upf.select(*_shape(CORE_FACT_COLUMNS, {
            "timestamp": F.col("timestamp"), "node_id": F.col("upf_id"), "node_type": F.lit("UPF"),
            "technology": F.lit("5G"),
            "dl_data_volume_gb": F.col("gtp_n3_octets_dl") / F.lit(1e9),
            "ul_data_volume_gb": F.col("gtp_n3_octets_ul") / F.lit(1e9)})),
    ]
    if pgw is not None:
        parts.append(pgw.select(*_shape(CORE_FACT_COLUMNS, {
            "timestamp": F.col("timestamp"), "node_id": F.col("pgw_id"), "node_type": F.lit("PGW"),
            "technology": F.lit("4G"), "active_sessions": F.col("sm_activepdnsessions"),
            "session_establish_attempts": F.col("sm_pdnconnestabatt"),
            "session_establish_successes": F.col("sm_pdnconnestabsucc"),
            "dl_data_volume_gb": F.col("sgi_volume_dl"),
            "ul_data_volume_gb": F.col("sgi_volume_ul")})))
    if smf is not None:
        parts.append(smf.select(*_shape(CORE_FACT_COLUMNS, {
            "timestamp": F.col("timestamp"), "node_id": F.col("smf_id"), "node_type": F.lit("SMF"),
            "technology": F.lit("5G"), "active_sessions": F.col("sm_activepdusessions"),
            "session_establish_attempts": F.col("sm_pdusessestabatt"),
            "session_establish_successes": F.col("sm_pdusessestabsucc")})))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ran_source_reconciliation(ran: DataFrame, enodeb: DataFrame, gnodeb: DataFrame) -> DataFrame:
    """Daily connection attempts per cell: loaded fact table against raw counters."""
    fact = ran.groupBy("cell_id", _day()).agg(F.sum("rrc_connestabatt").alias("fact_attempts"))
    raw_rows = (enodeb.select("cell_id", "timestamp", "rrc_connestabatt")
                .unionByName(gnodeb.select("cell_id", "timestamp", "rrc_connestabatt")))
    raw = raw_rows.groupBy("cell_id", _day()).agg(F.sum("rrc_connestabatt").alias("raw_attempts"))
    both = fact.join(raw, ["cell_id", "day"], "full_outer")
    return both.select("cell_id", "day", "fact_attempts", "raw_attempts",
                       (F.col("fact_attempts") - F.col("raw_attempts")).alias("difference"))


def core_upf_volume_reconciliation(core: DataFrame, upf: DataFrame) -> DataFrame:
    """Daily 5G user-plane volume: common core fact table against raw UPF octets."""
    fact = (core.where(F.col("node_type") == "UPF")
            .groupBy("node_id", _day()).agg(F.sum("dl_data_volume_gb").alias("fact_dl_gb")))
    raw = (upf.groupBy(F.col("upf_id").alias("node_id"), _day())
           .agg(F.sum(F.col("gtp_n3_octets_dl") / F.lit(1e9)).alias("raw_dl_gb")))
    both = fact.join(raw, ["node_id", "day"], "full_outer")
    return both.select("node_id", "day", "fact_dl_gb", "raw_dl_gb",
                       (F.col("fact_dl_gb") - F.col("raw_dl_gb")).alias("difference_gb"))


def core_node_health_by_vendor(core: DataFrame, elements: DataFrame) -> DataFrame:
    """Core node load and success rates by the nodes' vendor and software version."""
    per_node = core.groupBy("node_type", "node_id").agg(
        F.sum("cpu_load").alias("cpu_s"), F.count("cpu_load").alias("cpu_n"),
        F.max("cpu_load").alias("cpu_max"),
        F.sum("memory_utilization").alias("mem_s"), F.count("memory_utilization").alias("mem_n"),
        F.sum("registration_successes").alias("rs"), F.sum("registration_attempts").alias("ra"),
        F.sum("session_establish_successes").alias("ss"),
        F.sum("session_establish_attempts").alias("sa"))
    dim = elements.select(F.col("element_id").alias("node_id"),
                          F.upper(F.trim("vendor")).alias("vendor"), "software_version")
    return (per_node.join(dim, "node_id", "left")
            .groupBy("node_type", "vendor", "software_version")
            .agg(F.count(F.lit(1)).alias("nodes"),
                 F.try_divide(F.sum("cpu_s"), F.sum("cpu_n")).alias("avg_cpu"),
                 F.max("cpu_max").alias("max_cpu"),
                 F.try_divide(F.sum("mem_s"), F.sum("mem_n")).alias("avg_memory"),
                 percent(F.sum("rs"), F.sum("ra")).alias("registration_success_rate"),
                 percent(F.sum("ss"), F.sum("sa")).alias("session_success_rate")))


def kpis_by_vendor_software(ran: DataFrame, sites: DataFrame, elements: DataFrame) -> DataFrame:
    """Radio KPIs by vendor and software version of each cell's radio node."""
    per_cell = ran.groupBy("cell_id").agg(
        F.sum("rrc_connestabsucc").alias("s"), F.sum("rrc_connestabatt").alias("a"),
        F.sum(finite("dl_throughput_mbps")).alias("thr_s"),
        F.count(finite("dl_throughput_mbps")).alias("thr_n"),
        F.sum(finite("cell_availability")).alias("av_s"),
        F.count(finite("cell_availability")).alias("av_n"))
    nodes = sites.select("cell_id", "node_id")
    dim = elements.select(F.col("element_id").alias("node_id"),
                          F.upper(F.trim("vendor")).alias("vendor"), "software_version")
    tagged = per_cell.join(nodes, "cell_id", "left").join(dim, "node_id", "left")
    return tagged.groupBy("vendor", "software_version").agg(
        F.count(F.lit(1)).alias("cells"),
        percent(F.sum("s"), F.sum("a")).alias("rrc_success_rate"),
        F.try_divide(F.sum("thr_s"), F.sum("thr_n")).alias("avg_dl_throughput"),
        F.try_divide(F.sum("av_s"), F.sum("av_n")).alias("avg_availability"))


__all__ = [
    "enodeb_daily_kpis", "gnodeb_daily_kpis", "mme_daily_kpis", "sgw_daily_kpis",
    "pgw_daily_kpis", "smf_daily_kpis", "amf_daily_kpis", "upf_daily_kpis", "core_daily_kpis",
    "transport_daily_kpis", "conform_ran", "conform_core", "ran_source_reconciliation",
    "core_upf_volume_reconciliation", "core_node_health_by_vendor", "kpis_by_vendor_software",
    "RAN_FACT_COLUMNS", "CORE_FACT_COLUMNS",
]
