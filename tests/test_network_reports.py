"""Hand-made cases of the reports that join radio, backhaul and geography."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from cellwatch.plans.domains import curated_ran_facts
from cellwatch.plans.outages import network_outage_events, outage_traffic_loss
from cellwatch.plans.relief import backhaul_failure_simulation, nearest
from cellwatch.plans.semantic import query_metrics
from cellwatch.plans.service import end_to_end_service_health
from cellwatch.plans.trends import level_shifts
from cellwatch.schemas import schema_of

START = dt.datetime(2025, 9, 1)


def table(spark, name, rows):
    """Rows given as dictionaries; columns left out are null."""
    schema = schema_of(name)
    return spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema)


def radio(cell, hour, availability, attempts=100, **more):
    return {"cell_id": cell, "timestamp": START + dt.timedelta(hours=hour), "cell_availability": float(availability),
            "rrc_connestabatt": attempts, "rrc_connestabsucc": attempts, "technology": "4G", **more}


def site(cell, place, device="D1", interface="I1", technology="4G"):
    return {"cell_id": cell, "site_id": place, "transport_device_id": device, "transport_interface_id": interface, "technology": technology}


def poll(hour, loss, device="D1", interface="I1"):
    return {"device_id": device, "interface_id": interface, "timestamp": START + dt.timedelta(hours=hour), "packet_loss_percent": float(loss)}


def test_overlapping_outages_are_one_event_and_a_gap_parts_two(spark):
    sites = table(spark, "cell_site", [site("a", "s1"), site("b", "s2", " D1 ", "I2"), site("c", "s3", None)])
    # Cell a is down in hours 1 and 2, b in 2 and 3, both are well in 4, and a is down again in 5.
    down = {("a", 1), ("a", 2), ("b", 2), ("b", 3), ("a", 5), ("c", 4)}
    ran = table(spark, "ran_performance", [radio(c, h, 50 + h if (c, h) in down else 100) for c in "abc" for h in range(7)])
    lossy = table(spark, "transport_perf", [poll(3.25, 4, interface="I2"), poll(3.5, 4, interface="I2"), poll(1, 0.5), poll(5, 9, interface="I2")])
    at = lambda h: START + dt.timedelta(hours=h)
    assert sorted(map(tuple, network_outage_events(ran, sites, lossy).collect())) == [
        ("D1", at(1), at(4), 2, 2, 4, 51.0, 1, "backhaul"), ("D1", at(5), at(6), 1, 1, 1, 55.0, 0, "radio")]


def test_lost_traffic_is_measured_against_healthy_hours_of_the_same_time(spark):
    sites = table(spark, "cell_site", [site("a", "s1"), site("b", "s1"), site("c", "s2")])
    rows = [radio("a", 8, 100, 100), radio("a", 32, 100, 140), radio("a", 56, 20, 30), radio("a", 57, 100, 999),
            radio("b", 8, 10, 5), radio("b", 9, 10, 5),   # never healthy
            radio("c", 8, 100, 50), radio("x", 8, 0, 7)]  # no outage; no site
    got = {r.site_id: tuple(r)[1:] for r in outage_traffic_loss(table(spark, "ran_performance", rows), sites).collect()}
    assert got == {"s1": (2, 3, 120.0, 90.0, 75.0), None: (1, 1, None, None, None)}


def test_shared_link_counts_once_for_each_technology(spark):
    sites = table(spark, "cell_site", [site("a", "s"), site("b", "s", technology=" 5g"), site("c", "s"), site("d", "s", "D2")])
    ran = table(spark, "ran_performance", [radio("a", 0, 100, 10), radio("b", 0, 100, 10, technology="5G ", rrc_connestabsucc=9)])
    polls = table(spark, "transport_perf", [poll(0, 8), poll(0.5, 4), poll(0.75, 0, "D2 ")])
    core = table(spark, "core_performance", [{
        "node_id": "m", "timestamp": START, "technology": "4G", "registration_attempts": 4, "registration_successes": 3,
        "session_establish_attempts": 2, "session_establish_successes": 2}])
    got = {r.technology: tuple(r)[2:] for r in end_to_end_service_health(ran, sites, polls, core).collect()}
    assert got["4G"] == (100.0, 96.0, 75.0, 100.0, pytest.approx(72.0), "registration")
    assert got["5G"] == (90.0, 94.0, None, None, None, "radio")


def test_sources_by_precedence(spark):
    when = {"timestamp": START, "cell_id": "a"}
    loaded = table(spark, "ran_performance", [
        when | {"technology": " 4g", "dl_prb_utilization": 5.0, "ul_prb_utilization": math.nan},
        when | {"technology": "4G", "dl_prb_utilization": 7.0, "rrc_connestabatt": 3}])
    lte = table(spark, "enodeb_perf", [row | {"rrc_connestabatt": 9, "ul_prb_utilization": 8.0, "erab_estabinitattnbr_qci": 0,
                                              "erab_estabinitsucc_nbr_qci": 1} for row in (when, when | {"cell_id": "b"})])
    nr = table(spark, "gnodeb_perf", [row | {"rru_prb_used_dl": 4.0} for row in (when, when | {"cell_id": "b"}, when | {"cell_id": "c"})])
    rows = lambda *tables: sorted((r.cell_id, r.technology, r.rrc_connestabatt, r.dl_prb_utilization, r.ul_prb_utilization,
                                   r.erab_estabsuccrate, r.source) for r in curated_ran_facts(*tables).collect())
    own, b, c = ("a", "4G", 3, 7.0, None, None, "fact"), ("b", "4G", 9, None, 8.0, None, "raw"), ("c", "5G", None, 4.0, None, None, "raw")
    assert rows(loaded, lte, nr) == [own, b, c]
    assert rows(*(t.unionByName(t) for t in (loaded, lte, nr))) == [own, b, c]
    assert rows(loaded, lte.limit(0), nr.limit(0)) == [own]
    assert rows(loaded.limit(0), lte, nr.limit(0)) == [("a", "4G", 9, None, 8.0, None, "raw"), b]
    assert [r[:2] for r in rows(loaded.limit(0), lte.limit(0), nr)] == [("a", "5G"), ("b", "5G"), ("c", "5G")]


def km(a, b):
    (lat, lon), (lat2, lon2) = (map(math.radians, p) for p in (a, b))
    share = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(share))


def test_nearest_equals_all_distances(spark):
    draw = random.Random(4)
    # Around the equator, a city, the date line and the pole; some at one place.
    centres = [(0.0, 0.0), (52.5, 13.4), (10.0, 180.0), (89.99, 50.0)]
    around = lambda: (lambda c: (c[0] + draw.uniform(-0.05, 0.0099), (c[1] + draw.uniform(-0.05, 0.05) + 180) % 360 - 180))(draw.choice(centres))
    points = {f"p{i}": around() for i in range(60)}
    others = {f"o{i:03}": around() for i in range(150)} | {f"same{i}": (0.0, 0.0) for i in range(9)} | {"p9x": points["p9"]}
    others |= {"east": (0.01, 0.01), "west": (0.01, -0.01)}
    points["middle"] = (0.01, 0.0)  # as far from east as from west
    frame = lambda places: spark.createDataFrame([(i, *place) for i, place in places.items()], "id string, lat double, lon double")
    got = {}
    for r in nearest(frame(points), frame(others), 5.0, 3).collect():
        got.setdefault(r.id, {})[r["rank"]] = (r.other_id, round(r.distance_km, 9))
    for name, place in points.items():
        near = sorted((round(km(place, other), 9), i) for i, other in others.items() if km(place, other) <= 5)[:3]
        assert got.get(name, {}) == {rank: (i, d) for rank, (d, i) in enumerate(near, 1)}


def test_load_of_a_failed_device_moves_to_the_nearest_site_that_stays_up(spark):
    place = lambda cell, name, device, north: site(cell, name, device) | {"location_lat": north / 111.195, "location_lon": 0.0}
    sites = table(spark, "cell_site", [
        place("a", "s1", "D1", 0), place("b", "s2", " D1", 1), place("c", "s3", "D2", 2), place("d", "s4", None, 2),
        place("e", "s5", "D3", 40), site("f", "s6", "D1"), place("g", "s7", None, 0.5),  # far away; no position; no samples
        place("h", "s3", "D4", 2)])
    use = {"a": 30.0, "b": 40.0, "c": 20.0, "d": 50.0, "e": 60.0, "f": 10.0}
    ran = table(spark, "ran_performance", [radio(c, 30, 100, 7, dl_prb_utilization=v) for c, v in use.items()]
                + [radio("a", 5, 100, 1000, dl_prb_utilization=99.0), radio("b", 29, 100, None, dl_prb_utilization=math.nan)])
    got = {r.device_id: tuple(r)[1:] for r in backhaul_failure_simulation(ran, sites).collect()}
    # With D1, s1 and s2 go to s3 (before s4, which is as near), and s6 is stranded.
    assert got == {"D1": (3, 3, 21, 1, 1, 90.0), "D2": (1, 1, 7, 0, 0, 70.0), "D3": (1, 1, 7, 1, 0, None), "D4": (1, 1, 0, 0, 0, 70.0)}


def test_lasting_shifts_are_found_and_spikes_are_not(spark):
    draw = random.Random(2)
    noise = [draw.uniform(-1, 1) for _ in range(30)]
    series = {"shift": [50 + n + 10 * (i >= 12) for i, n in enumerate(noise)], "spike": [50 + n + 40 * (i == 15) for i, n in enumerate(noise)],
              "flat": [0.1] * 30, "noise": [50 + n for n in noise], "short": [1.0] * 6 + [2.0] * 7, "step": [1.0] * 7 + [2.0] * 7}
    rows = [(key, START.date() + dt.timedelta(days=i), float(v)) for key, values in series.items() for i, v in enumerate(values)]
    got = {r.key: (r.shift_date, r.is_shift) for r in level_shifts(spark.createDataFrame(rows, "key string, day date, value double"), ["key"]).collect()}
    assert got["shift"] == (START.date() + dt.timedelta(days=12), True)
    assert got["step"] == (START.date() + dt.timedelta(days=7), True)
    assert got["flat"] == (None, False) and not got["spike"][1] and not got["noise"][1] and "short" not in got


def test_unknown_metric_names_are_rejected(spark):
    ran, sites = table(spark, "ran_performance", []), table(spark, "cell_site", [])
    with pytest.raises(ValueError, match="avg_dl_prbb"):
        query_metrics(ran, sites, ["avg_dl_prbb", F.count("*").alias("rows")])
