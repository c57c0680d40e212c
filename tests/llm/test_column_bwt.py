import random
from collections import Counter, defaultdict

import numpy as np

from cellwatch.llm.anchors import anchored_runs
from cellwatch.llm.column_bwt import repeated_starts


def test_repeated_starts_match_brute_force():
    rng = random.Random(1)
    for trial in range(300):
        letters = b"ab" if trial % 2 else b"abcdefgh"
        strings = [bytes(rng.choice(letters) for _ in range(rng.randint(1, 40))) for _ in range(rng.randint(1, 8))]
        strings += [strings[0], b"x" + strings[0][3:20]] if trial % 3 == 0 else []
        places = [rng.randrange(len(s)) for s in strings]
        width = rng.randint(1, 9)
        seen = Counter((i - place, s[i:i + width]) for s, place in zip(strings, places)
                       for i in range(len(s) - width + 1))
        want = [[i for i in range(len(s) - width + 1) if seen[i - place, s[i:i + width]] > 1]
                for s, place in zip(strings, places)]
        assert [list(x) for x in repeated_starts(strings, places, width)] == want
        first = {}
        for k, (s, place) in enumerate(zip(strings, places)):
            for i in range(len(s) - width + 1):
                first.setdefault((i - place, s[i:i + width]), k)
        later = [[i for i in range(len(s) - width + 1) if first[i - place, s[i:i + width]] < k]
                 for k, (s, place) in enumerate(zip(strings, places))]
        assert [list(x) for x in repeated_starts(strings, places, width, keep_first=True)] == later


def test_runs_cover_each_window_once_and_equal_windows_share_anchors():
    rng = random.Random(2)
    passage = bytes(rng.choice(b"abcdefghij ") for _ in range(900))
    text = b"".join(bytes(rng.choice(b"klmnop ") for _ in range(n)) + passage for n in (50, 70001, 333)) + b"z" * 1500
    anchors, covered = defaultdict(set), []
    for start, count, lead, anchor in anchored_runs(np.frombuffer(text, np.uint8), 400):
        for s, n, at, a in zip(start.tolist(), count.tolist(), lead.tolist(), anchor.tolist()):
            covered += range(s, s + n)
            for i in range(n):
                anchors[text[s + i:s + i + 400]].add((a, at - i))
    assert covered == list(range(len(text) - 399))
    assert all(len(found) == 1 for found in anchors.values())
