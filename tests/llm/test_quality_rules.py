import re
from collections import Counter

import pytest

from cellwatch.llm import quality_rules as Q

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text):
    words = WORD.findall(text or "")
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if seen[run] > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(covered))


TEXTS = [None, "", "  \n\t ", "one", "a b c d e f g h", "a b c d e f g h " * 2, "x " * 40,
         "  lead\x0btab\x0cfeed\r\nline\nline\n\nline ", "é€𝄞 wörd nbsp & # <b>",
         "the cat sat on the mat and then it went to the house of the dog by the river in the sun",
         "p q r s t u v w x y z " + "a b c d e f g h i j k " * 3 + "end", "long " * 5 + "y" * 50000]


def test_counts_match_brute_force(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:6] for r in Q.quality_report(docs).collect()}
    assert got == {i: brute_force(text) for i, text in enumerate(TEXTS)}


def test_share_of_exactly_thirty_percent_passes(spark):
    # 16 of 54 words repeat (29.6 %), then 16 of 53 (30.2 %).
    run = " ".join(f"r{i}" for i in range(8))
    docs = spark.createDataFrame(
        [(n, f"{run} " + " ".join(f"w{i}" for i in range(n)) + f" {run}") for n in (37, 38)], "doc_id long, text string")
    assert {r.doc_id: r.base_failed for r in Q.quality_report(docs).collect()} == {37: True, 38: False}


def test_filter_keeps_prose_and_its_columns(spark):
    prose = "the cat sat on the mat and then it went to the house of the dog by the river in the sun"
    junk = " ".join(f"word{i}***" for i in range(40))
    docs = spark.createDataFrame([(1, prose, 5), (2, junk, 6), (3, None, 7), (1, prose, 5)],
                                 "doc_id long, text string, n_words long")
    assert [tuple(r) for r in Q.with_good_quality(docs).collect()] == [(1, prose, 5)] * 2
    assert Q.with_good_quality(docs.limit(0)).count() == 0


def test_one_projection_without_user_functions(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    plan = Q.quality_report(docs)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Exchange|Python|Arrow", plan)


@pytest.mark.parametrize("rules", [{"n_words": (2, 3)}])
def test_own_rule_table(spark, rules):
    docs = spark.createDataFrame([(n, "w " * n) for n in range(1, 5)], "doc_id long, text string")
    assert sorted(r.doc_id for r in Q.with_good_quality(docs, rules=rules).collect()) == [2, 3]


def test_stop_words_are_asked_only_of_languages_that_have_them(spark):
    polish = "Rano pociąg przyjechał punktualnie, więc wszyscy podróżni zdążyli jeszcze wypić gorącą herbatę przed " \
             "ważnym spotkaniem, które zaczynało się dopiero o dziewiątej godzinie obok ratusza."
    docs = spark.createDataFrame([(1, polish, "pl"), (2, polish, "en"), (3, polish, None), (4, "short", "pl")], "doc_id long, text string, lang string")
    assert [r.doc_id for r in Q.with_good_quality(docs).collect()] == [1]
    assert {r.doc_id: r.kept for r in Q.quality_report(docs).collect()} == {1: True, 2: False, 3: False, 4: False}
