import hashlib
import random
import re

from cellwatch.llm.decontamination import benchmark_hits, contamination_report, without_benchmark_text


def cut(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items):
    rows = []
    for doc_id, text in docs:
        own, hit, names = cut(text), set(), set()
        for item_id, body in items:
            words = cut(body)
            size = min(len(words), 10)
            windows = {tuple(words[a:a + size]) for a in range(len(words) - size + 1)} if words else set()
            for a in range(len(own)):
                if tuple(own[a:a + size]) in windows and a + size <= len(own):
                    hit.update(range(a, a + size))
                    names.add("" if item_id is None else str(item_id))
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        rows.append((doc_id, len(own), len(hit), len(names), digest, bool(hit)))
    return sorted(rows, key=str)


def collection():
    draw = random.Random(3)

    def text(n):
        return " ".join(draw.choice(["ab", "Ab,", "é", "É", "x-y", "7", "cd."]) for _ in range(n))

    items = [(i, text(draw.choice([2, 7, 12, 30]))) for i in range(12)]
    items += [(12, None), (13, "?!"), (14, "Zebra."), (None, "null item words here"), (3, items[3][1]), (10, items[2][1])]
    docs = [(i, text(draw.randrange(60))) for i in range(30)]
    docs += [(40 + i, f"Before, {body or ''}; after") for i, (_, body) in enumerate(items)]
    docs += [(90, None), (91, ""), (92, "..."), (40, docs[30][1]), (40, docs[31][1]), (None, "a ZEBRA"), (93, "ab " * 3000)]
    return docs, items


def test_report_matches_brute_force(spark):
    docs, items = collection()
    got = contamination_report(spark.createDataFrame(docs, "doc_id long, text string"),
                               spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect()), key=str) == expected(docs, items)


def test_blocks_of_hashes_find_the_same(spark):
    docs, items = (spark.createDataFrame(rows, f"{key} long, text string")
                   for rows, key in zip(collection(), ("doc_id", "item_id")))
    whole, blocks = (sorted((r.key_a, r.key_b, tuple(sorted(r.hit)), tuple(r["items"])) for r in
                            benchmark_hits(docs, items, hashes_at_once=size).collect()) for size in (10**6, 7))
    assert whole == blocks


def test_removal_of_words_and_documents(spark):
    items = spark.createDataFrame([(1, "Which colour has the clear sky at noon in summer?"), (2, "zebra")], "item_id long, text string")
    question = "WHICH colour has the clear sky, at noon - in summer? "
    docs = spark.createDataFrame(
        [(1, f"  Read: {question}Blue.", 5, 0), (2, "Clean text.", 6, 0), (3, None, 7, 0), (4, "Zebra", 8, 0), (2, "Clean text.", 6, 0)],
        "doc_id long, text string, hit int, item_id int")
    left = without_benchmark_text(docs, items)
    assert left.columns == docs.columns
    assert sorted((r.doc_id, r.text or "", r.hit) for r in left.collect()) == [
        (1, "  Read: Blue.", 5), (2, "Clean text.", 6), (2, "Clean text.", 6), (3, "", 7), (4, "", 8)]
    assert sorted(r.doc_id for r in without_benchmark_text(docs, items, whole_documents=True).collect()) == [2, 2, 3]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r)[:4] for r in contamination_report(docs, items).collect()] == [(1, 2, 0, 0)]
    assert contamination_report(docs.limit(0), items).count() == 0
    assert without_benchmark_text(docs, items).collect() == docs.collect()
