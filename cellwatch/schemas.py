"""Declared shapes of the network tables: columns, types, keys and text limits.

Column order matters: delivered CSV files bind fields by position.
"""

from __future__ import annotations

from pyspark.sql.types import (DataType, DateType, DoubleType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

_TYPES: dict[str, DataType] = {
    "STRING": StringType(), "BIGINT": LongType(), "DOUBLE": DoubleType(),
    "DATE": DateType(), "TIMESTAMP_NTZ": TimestampNTZType(),
}

# Spark DDL of every table, in delivery (field) order.
TABLE_DDL: dict[str, str] = {
    "cell_site": (
        "cell_id STRING, site_id STRING, node_id STRING, technology STRING, "
        "location_lat DOUBLE, location_lon DOUBLE, transport_device_id STRING, "
        "transport_interface_id STRING, region STRING, city STRING, "
        "installation_date DATE, status STRING"),
    "network_element": (
        "element_id STRING, element_type STRING, element_subtype STRING, vendor STRING, "
        "software_version STRING, hardware_model STRING, location_lat DOUBLE, "
        "location_lon DOUBLE, region STRING, installation_date DATE, "
        "capacity_rating DOUBLE, status STRING"),
    "ran_performance": (
        "timestamp TIMESTAMP_NTZ, cell_id STRING, technology STRING, "
        "rrc_connestabatt BIGINT, rrc_connestabsucc BIGINT, dl_prb_utilization DOUBLE, "
        "ul_prb_utilization DOUBLE, cell_availability DOUBLE, dl_throughput_mbps DOUBLE, "
        "ul_throughput_mbps DOUBLE, handover_attempts BIGINT, handover_successes BIGINT, "
        "erab_estabsuccrate DOUBLE, pdu_sessestabsuccrate DOUBLE"),
    "enodeb_perf": (
        "enodeb_id STRING, vendor STRING, cell_id STRING, timestamp TIMESTAMP_NTZ, "
        "rrc_connestabatt BIGINT, rrc_connestabsucc BIGINT, s1sig_connestabatt BIGINT, "
        "s1sig_connestabsucc BIGINT, erab_estabinitattnbr_qci BIGINT, "
        "erab_estabinitsucc_nbr_qci BIGINT, x2_ho_execsuccnbr BIGINT, "
        "dl_prb_utilization DOUBLE, ul_prb_utilization DOUBLE, dl_throughput_cell DOUBLE, "
        "ul_throughput_cell DOUBLE, cell_availability DOUBLE, f1ap_pagingreceivednbr BIGINT"),
    "gnodeb_perf": (
        "gnodeb_id STRING, vendor STRING, cell_id STRING, timestamp TIMESTAMP_NTZ, "
        "rrc_connestabatt BIGINT, rrc_connestabsucc BIGINT, "
        "ngap_pdusessresourcesetupatt BIGINT, ngap_pdusessresourcesetupsucc BIGINT, "
        "qos_flows_estab_succ BIGINT, erab_estabinitsucc_nbr_qci BIGINT, "
        "xn_ho_execsuccnbr BIGINT, rru_prb_used_dl DOUBLE, rru_prb_used_ul DOUBLE, "
        "drb_uethpdl DOUBLE, drb_uethpul DOUBLE, cell_availability DOUBLE, "
        "f1ap_pagingreceivednbr BIGINT"),
    "core_performance": (
        "timestamp TIMESTAMP_NTZ, node_id STRING, node_type STRING, technology STRING, "
        "active_sessions BIGINT, cpu_load DOUBLE, memory_utilization DOUBLE, "
        "registration_attempts BIGINT, registration_successes BIGINT, "
        "session_establish_attempts BIGINT, session_establish_successes BIGINT, "
        "paging_attempts BIGINT, dl_data_volume_gb DOUBLE, ul_data_volume_gb DOUBLE"),
    "mme_perf": (
        "mme_id STRING, timestamp TIMESTAMP_NTZ, vendor STRING, mm_attachedues BIGINT, "
        "mm_attachatt BIGINT, mm_attachsucc BIGINT, cpu_load DOUBLE, paging_attempts BIGINT, "
        "mm_tau_att BIGINT, mm_tau_succ BIGINT, s6a_authinforeq BIGINT, "
        "s6a_authinfosucc BIGINT"),
    "sgw_perf": (
        "sgw_id STRING, timestamp TIMESTAMP_NTZ, gtp_activetunnels BIGINT, "
        "gtp_dl_throughput DOUBLE, gtp_ul_throughput DOUBLE, s1u_volume_dl DOUBLE, "
        "s1u_volume_ul DOUBLE, s5s8_volume_dl DOUBLE"),
    "pgw_perf": (
        "pgw_id STRING, timestamp TIMESTAMP_NTZ, sm_activepdnsessions BIGINT, "
        "sm_pdnconnestabatt BIGINT, sm_pdnconnestabsucc BIGINT, sgi_volume_dl DOUBLE, "
        "sgi_volume_ul DOUBLE, apn_data_volume DOUBLE"),
    "amf_perf": (
        "amf_id STRING, timestamp TIMESTAMP_NTZ, vendor STRING, rm_registeredues BIGINT, "
        "rm_regatt BIGINT, rm_regsucc BIGINT, cpu_load DOUBLE, paging_attempts BIGINT, "
        "mm_mobilityregupdateatt BIGINT, mm_mobilityregupdatesucc BIGINT"),
    "smf_perf": (
        "smf_id STRING, timestamp TIMESTAMP_NTZ, sm_pdusessestabatt BIGINT, "
        "sm_pdusessestabsucc BIGINT, sm_activepdusessions BIGINT, n4_sessestabreq BIGINT, "
        "n4_sessestabsucc BIGINT"),
    "upf_perf": (
        "upf_id STRING, timestamp TIMESTAMP_NTZ, gtp_n3_octets_dl DOUBLE, "
        "gtp_n3_octets_ul DOUBLE, gtp_n3_packets_dl DOUBLE, gtp_n3_packets_ul DOUBLE, "
        "n6_throughput_dl DOUBLE, n6_throughput_ul DOUBLE, packet_loss_rate_ul DOUBLE"),
    "transport_perf": (
        "device_id STRING, interface_id STRING, timestamp TIMESTAMP_NTZ, "
        "bandwidth_utilization_in DOUBLE, bandwidth_utilization_out DOUBLE, "
        "interface_discards_in BIGINT, interface_errors_out BIGINT, latency_ms DOUBLE, "
        "jitter_ms DOUBLE, packet_loss_percent DOUBLE, cpu_load DOUBLE"),
    "trouble_tickets": (
        "ticket_id BIGINT, cell_id STRING, team STRING, opened_at TIMESTAMP_NTZ, "
        "resolved_at TIMESTAMP_NTZ"),
}

# Columns that identify a row.  Counter tables are keyed by time plus entity.
TABLE_KEYS: dict[str, tuple[str, ...]] = {
    "cell_site": ("cell_id",),
    "network_element": ("element_id",),
    "ran_performance": ("timestamp", "cell_id"),
    "enodeb_perf": ("timestamp", "cell_id"),
    "gnodeb_perf": ("timestamp", "cell_id"),
    "core_performance": ("timestamp", "node_id"),
    "mme_perf": ("timestamp", "mme_id"),
    "sgw_perf": ("timestamp", "sgw_id"),
    "pgw_perf": ("timestamp", "pgw_id"),
    "amf_perf": ("timestamp", "amf_id"),
    "smf_perf": ("timestamp", "smf_id"),
    "upf_perf": ("timestamp", "upf_id"),
    "transport_perf": ("timestamp", "device_id", "interface_id"),
    "trouble_tickets": ("ticket_id",),
}

# Maximum string length in characters; any string column not listed holds 50.
DEFAULT_STRING_LIMIT = 50
STRING_LIMITS: dict[str, int] = {
    "technology": 20,
    "status": 20,
    "city": 100,
    "hardware_model": 100,
}

# The twelve tables the network delivers, in load order.
NETWORK_TABLES: tuple[str, ...] = (
    "cell_site", "network_element", "ran_performance", "enodeb_perf", "gnodeb_perf",
    "core_performance", "mme_perf", "sgw_perf", "amf_perf", "upf_perf",
    "transport_perf", "trouble_tickets",
)


def schema_of(table: str) -> StructType:
    """The declared StructType of a table."""
    fields = []
    for part in TABLE_DDL[table].split(","):
        name, kind = part.split()
        fields.append(StructField(name, _TYPES[kind], True))
    return StructType(fields)


def string_limit(column: str) -> int:
    return STRING_LIMITS.get(column, DEFAULT_STRING_LIMIT)
