import hashlib
import random
from collections import Counter

import pytest

from cellwatch.llm.repeated_text import (repeated_text, repeated_text_report, without_repeated_passages,
                                          without_repeated_text)


def brute_force(texts, width):
    bodies = [(text or "").encode() for text in texts]
    seen = Counter(body[i:i + width] for body in bodies for i in range(len(body) - width + 1))
    result = []
    for body in bodies:
        gone = set()
        for i in range(len(body) - width + 1):
            if seen[body[i:i + width]] > 1:
                gone.update(range(i, i + width))
        spans = sum(i - 1 not in gone for i in gone)
        result.append((len(body), len(gone), spans, bytes(b for i, b in enumerate(body) if i not in gone)))
    return result


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with shared passages, near the width in length, in varied surroundings."""
    rng = random.Random(4)

    def prose(n):
        return "".join(rng.choice("abcdefgh éèü 東\n") for _ in range(n))

    passages = [prose(n) for n in (250, 330, 395, 420, 700, 2500)]
    found = [None, "", "short", "x" * 3000, "x" * 401, "ab" * 600, prose(600)]
    for _ in range(60):
        found.append(prose(rng.randrange(300)) + rng.choice(passages) + prose(rng.randrange(500)) + rng.choice(passages))
    for _ in range(10):
        passage = passages[5]
        at = rng.randrange(2000)
        found.append(prose(40) + passage[at:at + rng.randrange(300, 500)] + prose(40))
    found.append(found[10])
    found.append(prose(100) + passages[5] + prose(70_000) + passages[5][:900])
    return found


@pytest.mark.parametrize("heavy", [20_000, 3])
def test_spans_match_brute_force(spark, texts, heavy):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.row.doc_id: r for r in repeated_text(docs, heavy=heavy).collect()}
    for i, (n_bytes, gone, spans, kept) in enumerate(brute_force(texts, 400)):
        row = got[i]
        assert (row.n_bytes, sum(s.end - s.start for s in row.spans), len(row.spans)) == (n_bytes, gone, spans)
        assert (row.kept or b"") == kept
    assert len(got) == len(texts) and got[0].kept is None


def test_report(spark, texts):
    docs = spark.createDataFrame([(i, text, "s") for i, text in enumerate(texts)], "doc_id long, text string, row string")
    want = [(i, n, gone, spans, hashlib.sha256(kept).hexdigest())
            for i, (n, gone, spans, kept) in enumerate(brute_force(texts, 400))]
    got = sorted(tuple(r) for r in repeated_text_report(docs).collect())
    assert [r[:5] for r in got] == want
    assert all(hashlib.sha256((r[5] or "").encode()).hexdigest() == r[4] for r in got if "\ufffd" not in (r[5] or "") and r[2] == 0)


def test_filter_returns_valid_text_in_the_same_columns(spark):
    passage = "".join(random.Random(1).choice("abcdef ") for _ in range(500))
    rows = [(1, "one é" + passage + "è", "a"), (2, "two" + passage + "é", "b"), (3, passage, "c"), (4, None, "d"),
            (5, "", "e"), (6, "clean", None), (6, "clean", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    left = without_repeated_text(docs)
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect()), key=str) == sorted(
        [(1, "one é", "a"), (2, "two", "b"), (4, None, "d"), (5, "", "e"), (6, "clean", None), (6, "clean", None)], key=str)
    assert without_repeated_text(docs.limit(0)).count() == 0


@pytest.mark.parametrize("heavy", [20_000, 3])
def test_first_copies_stay(spark, texts, heavy):
    """Every window stays somewhere, and no window starts in two texts of what was not removed."""
    width = 400
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    gone, starts = {}, {}
    for r in repeated_text(docs, heavy=heavy, keep_first=True).collect():
        body = (texts[r.row.doc_id] or "").encode()
        gone[r.row.doc_id] = {i for s in r.spans for i in range(s.start, s.end)}
        for i in range(len(body) - width + 1):
            starts.setdefault(body[i:i + width], []).append((r.row.doc_id, i))
    for places in starts.values():
        whole = [(d, i) for d, i in places if gone[d].isdisjoint(range(i, i + width))]
        assert len(whole) <= 1
        if len(places) == 1 and not gone[places[0][0]]:
            assert whole == places
    assert sum(map(len, gone.values())) < sum(n for _, n, _, _ in brute_force(texts, width))


def test_passages_stay_in_one_document(spark):
    rng = random.Random(6)

    def prose(n):
        return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randrange(3, 8))) for _ in range(n))

    passage, short = prose(51), prose(45)
    rows = [(i, f"{prose(30)} {passage} {prose(30)}", i) for i in range(8)]
    rows += [(10 + i, f"{prose(30)} {short}. {prose(30)}", i) for i in range(3)]
    rows += [(20, passage, 1), (21, None, 2), (22, "", 3), (23, prose(80), 4)]
    rows += [rows[-1], (None, prose(60), 5), (8, f'{prose(9)} "{passage}"', 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int")
    left = without_repeated_passages(docs)
    assert left.columns == docs.columns
    got = sorted(map(tuple, left.collect()), key=str)
    assert sum(passage in (text or "") for _, text, _ in got) == 1
    # Nothing but the passage is gone, and other texts are as they were.
    plain = lambda table: {(i, " ".join((text or "").replace(passage, "").split()), n) for i, text, n in table if '"' not in (text or "")}
    assert plain(got) | {(20, "", 1)} == plain(rows)
    assert all(len(text.split()) == 11 for _, text, n in got if n == 6 and passage not in text)
    assert sum(i == 23 for i, _, _ in got) == 2
