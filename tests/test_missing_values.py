"""Missing measurements stay missing in downtime, experience scores and anomaly scores."""

import datetime as dt

from cellwatch.plans.domains import pgw_counter_daily_kpis, smf_counter_daily_kpis
from cellwatch.plans.models import kpi_anomaly_model, score_limits
from cellwatch.plans.reports import daily_cell_downtime, qoe_score, throughput_by_technology
from cellwatch.plans.semantic import query_metrics
from cellwatch.schemas import schema_of

T0 = dt.datetime(2025, 9, 1)
HOUR = dt.timedelta(hours=1)


def _ran(spark, rows):
    """Rows of (time, cell, technology, attempts, successes, PRB, availability, throughput)."""
    full = [(t, cell, tech, att, succ, prb, None, avail, thr, None, None, None, None, None)
            for t, cell, tech, att, succ, prb, avail, thr in rows]
    return spark.createDataFrame(full, schema_of("ran_performance"))


def _sites(spark, *rows):
    return spark.createDataFrame([(cell, site, "N", "4G", None, None, None, None, "R", city, None, "Active")
                                  for cell, site, city in rows], schema_of("cell_site"))


def test_hours_without_availability_add_no_downtime(spark):
    day = T0 + 24 * HOUR
    ran = _ran(spark, [(T0, "a", "4G", 1, 1, 1.0, 90.0, 1.0), (T0 + HOUR, "a", "4G", 1, 1, 1.0, None, 1.0),
                       (T0 + 2 * HOUR, "a", "4G", 1, 1, 1.0, 120.0, 1.0), (day, "a", "4G", 1, 1, 1.0, float("nan"), 1.0)])
    got = {r.day.day: tuple(r)[2:] for r in daily_cell_downtime(ran).collect()}
    assert got == {1: (2, 95.0, 6.0), 2: (0, None, None)}


def test_site_without_throughput_is_scored_on_the_rest(spark):
    ran = _ran(spark, [(T0, "a", "4G", 10, 8, 1.0, 90.0, None)])
    row = qoe_score(ran, _sites(spark, ("a", "s", "X"))).first()
    assert row.throughput_score is None and row.qoe_score == 85.0


def test_spellings_of_one_technology_and_city_are_one_group(spark):
    ran = _ran(spark, [(T0, "a", " 4g", 10, 8, 1.0, 90.0, 10.0), (T0, "b", "4G", 10, 10, 1.0, 90.0, 30.0)])
    sites = _sites(spark, ("a", "s", "Lisboa "), ("b", "s", "LISBOA"))
    metrics = ["rrc_success_rate", "avg_dl_throughput", "total_sites"]
    assert [tuple(r) for r in query_metrics(ran, sites, metrics, by=["tech", "city"]).collect()] == [
        ("4G", "LISBOA", 90.0, 20.0, 2)]
    assert query_metrics(ran, sites, ["total_sites"], where={"city": "lisboa"}).first()[0] == 2
    assert query_metrics(ran, sites, ["avg_dl_throughput"], where={"tech": ["4g "]}).first()[0] == 20.0
    by_tech = throughput_by_technology(ran).first().asDict()
    assert 20.0 in by_tech.values()


def test_one_kpi_far_off_or_several_moderately_off_flag_an_hour(spark):
    def value(i, spread):
        return (i % 5 - 2) * spread  # median deviation of one spread

    rows = []
    for i in range(200):
        far, moderate = i == 150, i == 170
        prb = 50 + (60 if far else 9 if moderate else value(i, 2))
        # Three KPIs about three robust deviations off at one hour, one far off at another.
        rows.append((T0 + i * HOUR, "a", "4G", None, None, float(prb), 90.0 - (9 if moderate else value(i, 2)),
                     50.0 - (9 if moderate else value(i, 2))))
    hours = {int((r.timestamp - T0) / HOUR): r for r in kpi_anomaly_model(_ran(spark, rows)).collect()}
    assert {i for i, r in hours.items() if r.is_anomaly} == {150, 170}
    together = [abs(v) for k, v in hours[170].asDict().items() if k.startswith("z_") and v is not None]
    assert len(together) == 3 and max(together) < 4
    assert score_limits(4.0, 4)[0] == 4 and score_limits(4.0, 4) == sorted(score_limits(4.0, 4))


def test_raw_gateway_counters(spark):
    pgw = spark.createDataFrame([("p", T0, 10, 8, 6, 1.0, float("nan"), None), ("p", T0, 20, None, None, 2.0, 3.0, None)],
                                "pgw_id string, timestamp timestamp_ntz, sm_activepdnsessions long, sm_pdnconnestabatt long, "
                                "sm_pdnconnestabsucc long, sgi_volume_dl double, sgi_volume_ul double, apn_data_volume double")
    assert tuple(pgw_counter_daily_kpis(pgw).first())[2:] == (75.0, 15.0, 20, 3.0, 3.0, None)
    smf = spark.createDataFrame([("s", T0, 4, 3, 7, 0, 0)], "smf_id string, timestamp timestamp_ntz, sm_pdusessestabatt long, "
                                "sm_pdusessestabsucc long, sm_activepdusessions long, n4_sessestabreq long, n4_sessestabsucc long")
    assert tuple(smf_counter_daily_kpis(smf).first())[2:] == (75.0, None, 7.0, 7)
