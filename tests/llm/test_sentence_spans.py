import random
import re
from collections import defaultdict

import numpy as np
import pytest

from cellwatch.llm.sentence_spans import (ANCHOR_GAP, LEAST_WORDS, PASSAGE_WORDS, SPAN_SENTENCES, _spans, run_hashes, runs,
                                          sentence_ends, without_repeated_sentences, word_hashes)


def sentences(text):
    """Lists of words, by the rule in plain words: up to a closing mark before white space, or to the end of the line."""
    return [part.split() for line in text.split("\n") for part in re.split(r"(?<=[.!?])\s+", line) if part.split()]


def runs_of(sizes, length, least):
    """All runs of sentences that are long enough, but would not be without their first or last one."""
    enough = lambda a, b: b - a >= length and sum(sizes[a:b]) >= least
    pairs = [(a, b) for a in range(len(sizes)) for b in range(a + 1, len(sizes) + 1)
             if enough(a, b) and not (enough(a + 1, b) and enough(a, b - 1))]
    return [(sum(sizes[:a]), sum(sizes[:b])) for a, b in pairs or [(0, len(sizes))] if sizes]


def brute_force(rows):
    """What stays of texts that are too short to hold a long passage."""
    seen, gone = {}, defaultdict(set)
    for key, text in sorted(rows, key=lambda r: r[0]):
        words = (text or "").lower().split()
        for start, end in sorted(runs_of([len(s) for s in sentences(text or "")], SPAN_SENTENCES, LEAST_WORDS)):
            first, _, stop = seen.setdefault(tuple(words[start:end]), (key, start, end))
            if first != key or start >= stop:
                gone[key].update(range(start, end))
    found = {}
    for key, text in rows:
        blank, *words = re.findall(r"^\s*|\S+\s*", text or "")
        owner = [k for k, s in enumerate(sentences(text or "")) for _ in s]
        found[key] = (text if text is None else blank + "".join(w for k, w in enumerate(words) if k not in gone[key]),
                      len(set(owner)), len({owner[k] for k in gone[key]}))
    return found


def test_sentences_end_with_marks_and_lines():
    for text in ["", "One. Two!  Three?\n\nFour", "a.b c.", "...\n.\n", "v 2.0 is out. Yes", "\n\n x", "東京。 é. \t z", "a\r\nb"]:
        words, ends = sentence_ends(text)
        assert words == text.split()
        assert [b - a for a, b in zip(ends, ends[1:])] == [len(s) for s in sentences(text)]


def test_runs_equal_their_definition():
    rng = random.Random(3)
    for _ in range(300):
        text = " ".join("x " * rng.randint(0, 6) + "x." for _ in range(rng.randint(0, 12)))
        length, least = rng.randint(1, 4), rng.randint(1, 15)
        words, ends = sentence_ends(text)
        got = list(zip(*(side.tolist() for side in runs(word_hashes(words), ends, length, least, 10 ** 6))))
        assert got == sorted(set(runs_of([len(s) for s in sentences(text)], length, least)))


def test_equal_runs_alone_have_equal_hashes():
    rng = random.Random(5)
    text = [rng.choice("abc") for _ in range(300)]
    places = [(a, b) for a in range(0, 290) for b in (a + 1, a + 4, a + 9)]
    starts, stops = zip(*places)
    one, two = run_hashes(word_hashes(text), *map(np.array, (starts, stops)))
    for hashes in (one, two):
        of = defaultdict(set)
        for (a, b), value in zip(places, hashes.tolist()):
            of["".join(text[a:b])].add(value)
        assert all(len(values) == 1 for values in of.values())
        assert len(set().union(*of.values())) == len(of)


def test_short_texts_match_brute_force(spark):
    rng = random.Random(9)

    def prose(n):
        return " ".join(" ".join(rng.choice("abcdefghij") * 2 for _ in range(rng.randint(1, 5))) + "." for _ in range(n))

    shared = [prose(8), prose(7), "Yes. No. Yes.", "aa bb. " * 10]
    rows = [(1, None), (2, ""), (3, "one line\nwithout stops")]
    rows += [(i, "\n".join([prose(rng.randint(0, 2)), rng.choice(shared), rng.choice(["", prose(2), shared[2].upper()])])) for i in range(4, 90)]
    rows = [(i, text) for i, text in rows if len((text or "").split()) < PASSAGE_WORDS]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_sentences, r.n_removed) for r in without_repeated_sentences(docs).collect()}
    assert got == brute_force(rows)
    assert sum(removed > 0 for *_, removed in got.values()) > 20


def test_long_texts_lose_long_passages_and_nothing_else(spark):
    rng = random.Random(11)
    new = lambda n: [f"w{rng.randrange(10 ** 9)}" + "." * (rng.random() < 0.1) for _ in range(n)]
    shared = [new(n) for n in (8, 15, 19, 25, 40, 51, 60, 300)]
    texts = [new(rng.randint(0, 60)) + rng.choice(shared) + new(rng.randint(0, 60)) for _ in range(150)]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: set(r.text.split()) for r in without_repeated_sentences(docs).collect()}
    seen = {LEAST_WORDS: set(), PASSAGE_WORDS: set()}
    for i, words in enumerate(texts):
        covered = {}
        for size, earlier in seen.items():
            windows = [(k, tuple(words[k:k + size])) for k in range(len(words) - size + 1)]
            covered[size] = {k + j for k, window in windows if window in earlier for j in range(size)}
            earlier.update(window for _, window in windows)
        gone = {k for k, word in enumerate(words) if word not in got[i]}
        assert gone <= covered[LEAST_WORDS]
        assert len(covered[PASSAGE_WORDS] - gone) <= 2 * (ANCHOR_GAP - 1)


def test_odd_tables(spark):
    passage = "The first of these has five words. The second one has six words. And a third."
    docs = spark.createDataFrame([(None, passage, 1), (7, passage, 2), (7, passage, 3)], "doc_id long, text string, at int")
    assert sorted((r.doc_id or 0, r.n_removed) for r in without_repeated_sentences(docs).collect()) == [(0, 0), (7, 3), (7, 3)]
    assert without_repeated_sentences(docs.limit(0)).count() == 0


@pytest.mark.parametrize("stops", [(), (30,), (20, 40)])
def test_passages_cut_inside_sentences_go(spark, stops):
    rng = random.Random(len(stops))

    def words(n):
        return [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]

    rows = []
    for i in range(0, 80, 2):
        shared = words(PASSAGE_WORDS)
        for k in stops:
            shared[k] += "."
        rows += [(i + k, " ".join(words(rng.randint(1, 60)) + shared + words(rng.randint(1, 60)))) for k in (0, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text.split() for r in without_repeated_sentences(docs).collect()}
    for i in range(0, 80, 2):
        assert got[i] == rows[i][1].split()
        assert len(set(got[i]) & set(got[i + 1])) <= 2 * (ANCHOR_GAP - 1)
        assert set(rows[i + 1][1].split()) - set(got[i]) <= set(got[i + 1])


def test_copies_of_short_texts_go(spark):
    texts = ["Yes.", "One sentence that has more than ten words in all of it.", "Two of them. The other one is here, with more words.",
             "same " * 200]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts * 2)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in without_repeated_sentences(docs).collect()}
    assert [got[i] for i in range(3)] == texts[:3] and [got[i] for i in range(4, 8)] == [""] * 4
    assert got[3].split() == ["same"] * (PASSAGE_WORDS - ANCHOR_GAP + 1)


def test_runs_are_dealt_out_once_and_not_stored(spark):
    docs = spark.createDataFrame([(1, "One. Two.")], "doc_id long, text string")
    plan = without_repeated_sentences(docs)._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning(hash" in line]
    assert len(dealt) == 1 and "Scan parquet" not in plan
    assert "_w0" not in plan  # nothing is computed for the comparison before the runs are dealt out


def test_copies_of_a_common_passage_do_not_meet_under_one_hash(spark):
    passage = " ".join(f"common{k}" for k in range(LEAST_WORDS)) + ". And so on."
    rows = spark.createDataFrame([(i, i * 7919, f"{passage}\nnumber {i}.") for i in range(500)],
                                 "id long, text_key long, body string").coalesce(1)
    spans = _spans(rows, SPAN_SENTENCES, LEAST_WORDS, PASSAGE_WORDS).groupBy("hash", "more").count()
    assert spans.agg({"count": "max"}).first()[0] < 10
