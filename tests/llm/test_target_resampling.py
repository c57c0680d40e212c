import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from cellwatch.llm import target_resampling
from cellwatch.llm.target_resampling import drawn_documents, features, first_rows, resampling_report, words


def runs(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return found, [zlib.crc32(" ".join(found[a:a + n]).encode()) % 10000 for n in (1, 2, 3) for a in range(len(found) - n + 1)]


def expected(docs, target, percent=5):
    own = [(doc_id, *runs(text)) for doc_id, text in docs]
    source, wanted = Counter(b for _, _, found in own for b in found), Counter(b for text in target for b in runs(text)[1])
    s_all, t_all = sum(source.values()) + 10000, sum(wanted.values()) + 10000
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((source[b] + 1) * t_all))) for b in range(10000)]
    rows = []
    for doc_id, found, buckets in own:
        share = (int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        weight = sum(gain[b] for b in buckets)
        rows.append([doc_id, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log(share))), None, len(found) >= 20])
    able = sorted((r for r in rows if r[5]), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[:percent * len(able) // 100]):
        row[4] = rank + 1
    return sorted(tuple(r[:5]) for r in rows)


def test_report_matches_brute_force(spark):
    draw = random.Random(5)
    text = lambda n: " ".join(draw.choice("the And of, sea é-ß 12 tree. run".split()) for _ in range(n))
    docs = [(i, text(draw.choice([0, 5, 19, 20, 40, 300]))) for i in range(300)] + [(300, None), (301, "...")]
    target = [text(30) for _ in range(5)] + [None]
    got = resampling_report(spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
                            spark.createDataFrame([(t,) for t in target], "text string"))
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == expected(docs, target)


def test_features_of_long_texts_do_not_depend_on_parts(monkeypatch):
    found = [b"w%d" % (i % 7) for i in range(23)]
    whole = np.sort(np.concatenate(list(features(found))))
    for size in (1, 2, 5, 21, 22, 23):
        monkeypatch.setattr(target_resampling, "WORDS_AT_ONCE", size)
        assert (np.sort(np.concatenate(list(features(found)))) == whole).all()
    assert words("Ab_C é1".encode()) == [b"ab", b"c", "é1".encode()]


@pytest.mark.parametrize("k", [0, 1, 7, 50, 199, 200])
def test_first_rows_cut_through_ties(spark, k):
    draw = random.Random(k)
    rows = [(draw.choice([1, 1, 1, 2, 9]), draw.randrange(4), i) for i in range(200)]
    table = spark.createDataFrame(rows, "a long, b long, c long").repartition(7)
    got = table.where(first_rows(table, ["a", "b", "c"], k))
    assert sorted(map(tuple, got.collect())) == sorted(rows)[:k]


def test_odd_rows(spark):
    long = "sea tree " * 20
    docs = spark.createDataFrame([(None, long, 1), (None, long, 1), (7, long, 2), (7, "other " * 20, 3), (8, None, 4)] ,
                                 "doc_id long, text string, score int")
    target = spark.createDataFrame([(long,)], "text string")
    ranks = [r.rank for r in resampling_report(docs, target).collect()]
    assert len(ranks) == 5 and set(ranks) == {None}
    half = drawn_documents(docs, target, percent=50)
    assert half.columns == docs.columns and 2 <= half.count() <= 3
    assert resampling_report(docs.limit(0), target).count() == 0
    assert resampling_report(docs, target.limit(0)).count() == 5
