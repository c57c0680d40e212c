"""Ingest: CSV parsing by position, validation, table loads and atomic reloads."""

import gzip
import os

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from cellwatch.schemas import NETWORK_TABLES
from cellwatch.sources.csv_ingest import accepted, ingest_csv, rejected
from cellwatch.sources.loader import load_csv, load_tables, read_loaded, read_quarantine, reload_by_date
from cellwatch.sources.store import read_current
from cellwatch.sources.validate import valid_rows

from tests.conftest import data_dir

SMALL = StructType([StructField("a", StringType()), StructField("b", LongType()),
                    StructField("c", DoubleType())])

# A small delivery with the usual defects; "bad", "short" and "long" must be rejected.
CSV_LINES = [
    "X,Y,Z", "ok,1,1.5", "n1,NULL,1", "n2,null,1", "n3,,1", '"a""b",2,2', "bad,zz,1",
    "short,1", "long,1,2,3", "frac,12.0,1", '"",3,3',
]


def _write_gz(folder, name, lines):
    path = os.path.join(folder, name)
    with gzip.open(path, "wt") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def test_csv_case_by_position(spark, scratch):
    path = _write_gz(scratch, "small.csv.gz", CSV_LINES)
    checked = ingest_csv(spark, path, "small", SMALL)
    good = {r.a: (r.b, r.c) for r in accepted(checked).collect()}
    assert good == {"ok": (1, 1.5), "n1": (None, 1.0), "n2": (None, 1.0), "n3": (None, 1.0),
                    'a"b': (2, 2.0), "frac": (12, 1.0), None: (3, 3.0)}
    reasons = sorted(r.reject_reason for r in rejected(checked).collect())
    assert reasons == ["bad_value", "field_count", "field_count"]
    assert checked.count() == len(CSV_LINES) - 1


def test_csv_rejects_non_finite_and_fractions(spark, scratch):
    path = _write_gz(scratch, "nums.csv.gz", ["h1,h2,h3", "x,1.5,1", "y,2,NaN", "z,3,Infinity", "w,4,2"])
    checked = ingest_csv(spark, path, "small", SMALL)
    reasons = {r.a: r.reject_reason for r in checked.collect()}
    assert reasons == {"x": "bad_value", "y": "not_finite", "z": "not_finite", "w": None}


def test_load_tables_counts_and_rerun(spark, scratch):
    root = data_dir("odd")
    out = os.path.join(scratch, "tables")
    report = {r.table_name: r for r in load_tables(spark, root, out).collect()}
    assert set(report) == set(NETWORK_TABLES)
    for name, r in report.items():
        assert r.rows_read == r.rows_loaded + r.rows_rejected
        src = spark.read.parquet(os.path.join(root, f"{name}.parquet"))
        assert r.rows_read == src.count()
        assert r.rows_loaded == valid_rows(src, name).count()
    loaded = read_loaded(spark, os.path.join(out, "ran_performance"))
    first = sorted(map(tuple, loaded.collect()), key=repr)
    again = {r.table_name: r for r in load_tables(spark, root, out).collect()}
    assert again["ran_performance"].rows_loaded == report["ran_performance"].rows_loaded
    second = sorted(map(tuple, read_loaded(spark, os.path.join(out, "ran_performance")).collect()), key=repr)
    assert first == second
    quarantine = read_quarantine(spark, os.path.join(out, "ran_performance"))
    assert quarantine.count() == report["ran_performance"].rows_rejected


def test_missing_table_does_not_stop_the_others(spark, scratch):
    out = os.path.join(scratch, "tables")
    report = {r.table_name: r for r in
              load_tables(spark, data_dir("sf0.001"), out, ["cell_site", "no_such_table"]).collect()}
    assert report["no_such_table"].rows_read is None and report["no_such_table"].error
    assert report["cell_site"].rows_loaded > 0


def test_reload_is_atomic_and_repeatable(spark, scratch):
    ran = spark.read.parquet(os.path.join(data_dir("sf0.001"), "ran_performance.parquet"))
    path = os.path.join(scratch, "ran_by_date")
    first = sorted(map(tuple, reload_by_date(ran, path).collect()))
    before = read_current(spark, path).count()
    failing = ran.withColumn("cell_id", F.raise_error(F.lit("broken feed")).cast("string"))
    try:
        reload_by_date(failing, path)
    except Exception:
        pass
    assert read_current(spark, path).count() == before
    assert sorted(map(tuple, reload_by_date(ran, path).collect())) == first
    assert "event_date" in read_current(spark, path).columns
    # Each stored file holds its rows in time order.
    import glob
    import pyarrow.parquet as pq
    files = glob.glob(os.path.join(path, "v-*", "event_date=*", "*.parquet"))
    assert files
    for f in files:
        times = pq.read_table(f, columns=["timestamp"]).column("timestamp").to_pylist()
        assert times == sorted(times, key=lambda t: (t is not None, t))


def test_load_csv_files_of_many_tables_in_one_call(spark, scratch):
    # Made-up deliveries: one clean, one with two malformed lines, one that never arrived.
    long_line = "t" * 60
    _write_gz(scratch, "smf_perf.csv.gz", ["h1,h2,h3,h4,h5,h6,h7", "s1,2025-09-01 00:00:00,1,1,5,1,1",
                                           "s" * 45 + ",2025-09-01 00:15:00,1,1,5,1,1"])
    _write_gz(scratch, "trouble_tickets.csv.gz", [
        "h1,h2,h3,h4,h5", "1,c1,team,2025-09-01 00:00:00,", f"2,c1,{long_line}", "zz,c1,team,2025-09-01 00:00:00,"])

    def reader(session, root, table):
        return ingest_csv(session, f"{root}/{table}.csv.gz", table)

    report = load_tables(spark, scratch, f"{scratch}/out", ["smf_perf", "trouble_tickets", "cell_site"], reader)
    got = {r[0]: tuple(r)[1:4] for r in report.collect()}
    assert got == {"smf_perf": (2, 2, 0), "trouble_tickets": (3, 1, 2), "cell_site": (None, None, None)}


def test_rows_are_stored_as_they_are_read(spark, scratch):
    # Made-up delivery: every third line is malformed.  Sorting the lines by outcome would hold a whole file in memory.
    teams = [f"t{i}" for i in range(300)]
    _write_gz(scratch, "trouble_tickets.csv.gz", ["h1,h2,h3,h4,h5"] + [
        f"{'zz' if i % 3 == 0 else i},c1,{team},2025-09-01 00:00:00," for i, team in enumerate(teams)])
    stored = f"{scratch}/out"
    counts = load_csv(spark, f"{scratch}/trouble_tickets.csv.gz", "trouble_tickets", stored)
    assert counts == {"rows_read": 300, "rows_loaded": 200, "rows_rejected": 100}
    assert [r.team for r in read_current(spark, stored).select("team").collect()] == teams
    assert [r.team for r in read_loaded(spark, stored).collect()] == [t for i, t in enumerate(teams) if i % 3]
    assert read_quarantine(spark, stored).count() == 100
