import random
import re
from itertools import combinations

import numpy as np
import xxhash

from cellwatch.llm.bit_planes import group_near, near_at, planes_of
from cellwatch.llm.components import connected_components
from cellwatch.llm.simhash import _near_links, fingerprint, near_copies, near_copy_report, without_near_copies


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, links):
    label = {node: node for node in nodes}
    while True:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
        if not changed:
            return label


def near_numbers(rng, n, base_count=6):
    """Made-up fingerprints: random ones, and neighbours a few bits from a few centres."""
    bases = [rng.getrandbits(64) for _ in range(base_count)]
    numbers = {rng.getrandbits(64) for _ in range(n // 2)}
    while len(numbers) < n:
        number = rng.choice(bases)
        for _ in range(rng.randrange(5)):
            number ^= 1 << rng.randrange(64)
        numbers.add(number)
    return sorted(numbers)


def test_fingerprint_matches_definition():
    for text in ["", " \n", "One", "one two", "one two three", "A b\tC d e f a b c", "É é É é x", "w " * 30000]:
        assert fingerprint(text) == plain_fingerprint(text)


def test_bit_planes_find_exactly_the_near_pairs():
    rng = random.Random(3)
    numbers = near_numbers(rng, 300)
    planes = planes_of(np.array(numbers, np.uint64))
    for radius in (0, 1, 2, 3, 6):
        for shift in (1, 2, 63, 64, 65, 130):
            lanes = np.zeros(planes.shape[1] * 64, np.uint8)
            lanes[:len(numbers) - shift] = 1
            got = near_at(planes, np.packbits(lanes, bitorder="little").view(np.uint64), shift, radius)
            assert list(got) == [i for i in range(len(numbers) - shift)
                                 if (numbers[i] ^ numbers[i + shift]).bit_count() <= radius]


def test_runs_are_compared_apart():
    prints = np.array([1, 3, 1, 3, 255], np.uint64)
    assert list(group_near(np.array([0, 0, 1, 1, 1]), prints, 2)) == [0, 0, 2, 2, 4]


def test_links_join_all_near_fingerprints_also_in_crowded_buckets(spark):
    numbers = near_numbers(random.Random(5), 500, 3)
    signed = [n - (1 << 64) if n >> 63 else n for n in numbers]
    want = components(signed, [(signed[i], signed[j]) for i, j in combinations(range(len(numbers)), 2)
                               if (numbers[i] ^ numbers[j]).bit_count() <= 2])
    prints = spark.createDataFrame([(n,) for n in signed], "print long")
    for heavy in (4096, 5):
        links = [tuple(r) for r in _near_links(prints, 2, heavy).collect()]
        assert components(signed, links) == want


def test_components_follow_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, n) for n in range(101, 160)] + [(7, 7), (None, 3), (200, 90)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    want = {n: 0 for n in range(41)} | {n: 100 for n in range(100, 160)} | {200: 90, 90: 90}
    assert {r.node: r.component for r in got} == want and len(got) == len(want)


def test_report_matches_brute_force(spark):
    rng = random.Random(7)
    base = [f"w{rng.randrange(5000)}" for _ in range(900)]
    texts = [None, "", "one", "One", " ".join(base), " ".join(base).upper(), "x"]
    for _ in range(12):
        words = list(base)
        words[rng.randrange(900)] = "changed"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts, 3)), "doc_id long, text string")
    prints = {i: plain_fingerprint(text) for i, text in enumerate(texts, 3)}
    want = components(prints, [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 2])
    got = near_copy_report(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {
        i: (f"{prints[i]:016x}", want[i]) for i in prints}


def test_filter_keeps_columns_and_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b c", 1), (2, "A b c", 2), (3, None, 3), (4, "", 4), (None, "z", 5)],
                                 "doc_id long, text string, component long")
    left = without_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.component for r in left.collect()) == [1, 3, 5]
    assert near_copies(docs.limit(0)).count() == 0


def test_repeated_rows_and_shared_keys_lose_no_text(spark):
    rows = [(1, "a b c", 1), (1, "a b c", 1), (2, "A b c", 2), (2, "x y z", 3), (None, "p q", 4), (None, "p q", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, first int")
    left = without_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == [(0, "p q"), (1, "a b c"), (2, "x y z")]
