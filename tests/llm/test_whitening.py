import math

import numpy as np

from cellwatch.llm.whitening import fit_whitening, plane_products, whitened, whitening_report

SCHEMA = "vec_id long, embedding array<float>, deviation int"


def rows_of(vectors):
    return [(i, None if v is None else [None if c is None else float(c) for c in v], 0) for i, v in enumerate(vectors)]


def test_plane_products_equal_products():
    values = np.random.default_rng(1).integers(0, 1 << 13, (333, 9))
    counts = plane_products(values, 13)
    assert (sum(counts[w] << w for w in range(25)) == values.T @ values).all()


def test_report_matches_numpy(spark):
    draw = np.random.default_rng(2)
    vectors = (draw.normal(size=(500, 10)) @ draw.normal(size=(10, 10))).astype(np.float32).tolist()
    vectors += [vectors[0]] * 200 + [None, [1.0] * 9 + [None], [math.nan] * 10, [math.inf] + [0.0] * 9, [], [1.0, 2.0]]
    got = whitening_report(spark.createDataFrame(rows_of(vectors), SCHEMA).repartition(4))
    assert got.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    rows = {(r.vec_id, r.component): r for r in got.collect()}
    x = np.floor(1024 * np.array(vectors[:700], np.float32).astype(float)) + 100000
    away = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(away.T @ away / 700)
    assert sorted(rows) == [(i, c) for i in range(700) for c in range(1, 9)]
    for c in range(1, 9):
        own = np.array([rows[i, c].whitened for i in range(700)])
        other = away @ axes[:, -c] / np.sqrt(values[-c])
        assert min(np.abs(own - other).max(), np.abs(own + other).max()) < 1e-8
        assert abs(rows[0, c].explained - values[-c] / values.sum()) < 1e-12 and rows[0, c].identity_error < 1e-9
    sums = x.astype(int).sum(axis=0).tolist()
    for i in (0, 300, 699):
        assert rows[i, 1].n == 700
        assert rows[i, 1].deviation == sum((700 * int(v) - s) ** 2 for v, s in zip(x[i], sums))


def test_flat_and_large_entries(spark):
    flat = spark.createDataFrame(rows_of([[1.0, 0.0], [1.0, 4.0], [1.0, 2.0]]), SCHEMA)
    assert [(r.component, r.whitened is None) for r in whitening_report(flat).where("vec_id = 1").orderBy("component").collect()] == [
        (1, False), (2, True)]
    same = whitening_report(flat.where("vec_id = 0")).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained) for r in same] == [(1, 0, None, None)] * 2
    large = spark.createDataFrame(rows_of([[1e9, 0.0], [-1e9, 1.0], [1e30, 1.0]]), SCHEMA)
    fitted = fit_whitening(large)
    assert fitted.n == 2 and fitted.identity_error < 1e-9
    assert {int(r.deviation) for r in whitened(large, fitted).collect()} == {(2 * 1024 * 10**9) ** 2 + 1024**2}
    assert {r.deviation for r in whitening_report(large).collect()} == {None}


def test_no_usable_vectors(spark):
    assert whitening_report(spark.createDataFrame(rows_of([None, [], [None]]), SCHEMA)).count() == 0
