import random

import numpy as np
import pytest

from cellwatch.llm.graded_quality import Buckets, features, fit, fit_grades, graded, grades_of

COMMON = [a + b for a in ("ba", "de", "fi", "go", "hu", "la", "me") for b in ("na", "re", "ti", "so", "mu", "")]


def made_texts(n, seed):
    """Made-up texts of three grades: shouting junk, prose with a marked word, and plain prose."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        grade = rng.randrange(3)
        words = [rng.choice(COMMON) + rng.choice(["", "", ".", ","]) for _ in range(rng.randint(20, 120))]
        if grade == 0:
            words = [word.upper() + "!!" for word in words]
        if grade == 1:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(["nasty", "vile"]))
        rows.append((i, " ".join(words), grade))
    return rows


def test_held_out_accuracy():
    rows, buckets = made_texts(900, 1), Buckets()
    found = [features(text, buckets) for _, text, _ in rows]
    grades = np.array([grade for *_, grade in rows])
    model = fit([p for p, _ in found[:600]], [v for _, v in found[:600]], grades[:600], 3)
    above = model.above(np.array([model.weights[p] @ v for p, v in found[600:]]))
    assert (np.diff(model.thresholds) > 0).all() and (above[:, 0] >= above[:, 1]).all()
    assert ((above > 0.5).sum(axis=1) == grades[600:]).mean() > 0.95


def test_fit_and_score_tables(spark):
    rows = made_texts(400, 2)
    docs = spark.createDataFrame([(i, text, grade) for i, text, grade in rows] + [(900, None, 0), (901, " ", 0), (901, " ", 0)],
                                 "doc_id long, text string, selected int")
    labels = spark.createDataFrame([(i, int(grade > 0), int(grade == 1)) for i, _, grade in rows[:250]]
                                   + [(None, 1, 0), (900, 0, 0), (5000, 1, None), (399, None, None)],
                                   "doc_id long, quality int, toxic int")
    model = fit_grades(docs, grades_of(labels), most_labels=240)
    got = graded(docs, model).collect()
    assert len(got) == 403
    by_id = {r.doc_id: r for r in got}
    assert np.mean([by_id[i].selected == (grade == 2) for i, _, grade in rows[250:]]) > 0.95
    assert all(by_id[i].expected_grade == 0 and not by_id[i].selected for i in (900, 901))
    assert graded(docs.limit(0), model).count() == 0
    with pytest.raises(ValueError):
        fit_grades(docs, grades_of(labels.where("quality = 0")))
