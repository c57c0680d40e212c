import hashlib
import re
from collections import defaultdict

from cellwatch.llm.exact_copies import exact_copies, exact_copy_report, without_exact_copies

TEXTS = ["a b", "ab", " a\tb ", None, "", "\n", "x" * 100, "x" * 99 + "y", "x" * 100 + " ", "é ü", "éü", "ab"]


def expected(rows):
    groups = defaultdict(list)
    for key, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), key))
    return {(key, min(group)[1], len(group), min(group)[1] == key, hashlib.sha256(body.encode()).hexdigest())
            for body, group in groups.items() for _, key in group}


def test_report_matches_brute_force(spark):
    rows = list(enumerate(TEXTS))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = exact_copy_report(docs)
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert {tuple(r) for r in got.collect()} == expected(rows)


def test_only_shared_groups_are_hashed(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    unhashed = {r.doc_id for r in exact_copies(docs).where("text_sha256 is null").collect()}
    assert unhashed == {9, 10}


def test_filter_keeps_one_row_per_text(spark):
    docs = spark.createDataFrame([(i, text, i, "s") for i, text in enumerate(TEXTS)],
                                 "doc_id long, text string, size int, shared string")
    left = without_exact_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [2, 5, 7, 8, 9, 10]
    assert without_exact_copies(docs.limit(0)).count() == 0


def test_repeated_rows_and_shared_keys_lose_no_text(spark):
    rows = [(1, "a long text", "x"), (1, "a long text", "x"), (2, "one", "y"), (2, "two", "y"), (3, "o n e", "z"), (None, "p", "n"),
            (None, "p", "n"), (None, "q", "n"), (4, None, "e"), (5, "", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key_a string")
    left = without_exact_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in left.collect()) == [
        (0, "p"), (0, "q"), (1, "a long text"), (2, "two"), (3, "o n e"), (4, "")]


def test_null_and_repeated_keys(spark):
    docs = spark.createDataFrame([(None, "p"), (1, "p"), (2, "q"), (2, "q"), (3, "r")], "doc_id long, text string")
    got = sorted((tuple(r)[:4] for r in exact_copies(docs).collect()), key=str)
    assert got == [(1, None, 2, False), (2, 2, 2, True), (2, 2, 2, True), (3, 3, 1, True), (None, None, 2, True)]
