import random

from cellwatch.llm.licenses import TEMPLATES, LicenseIndex, bigrams, license_matches, plain_words


def test_size_bounds_lose_no_match():
    index = LicenseIndex(TEMPLATES, 0.5)
    texts = [text for _, text in TEMPLATES] + [text[:len(text) // 2] for _, text in TEMPLATES] + ["nothing here", ""]
    for text in texts:
        own = bigrams(text)
        best = max((2 * len(own & bigrams(t)) / ((len(own) + len(bigrams(t))) or 1) for _, t in TEMPLATES))
        found = index.best(text)
        assert (found[1] if found else 0) == (best if best >= 0.5 else 0)


def test_matches(spark):
    body = next(text for name, text in TEMPLATES if name == "MIT" and len(text) > 200)
    wrapped = "Title\n\n" + body.replace(", ", ",\n") + "\n\nMore text."
    docs = spark.createDataFrame([
        (1, "Some prose.\nreleased under the mit license\nThe end."), (2, wrapped), (3, None), (4, ""),
        (5, "The license of this song is unknown."), (6, "Licensed under CC BY-NC 4.0."),
        (6, "Licensed under CC BY-NC 4.0.")], "doc_id long, text string")
    got = sorted((r.doc_id, r.license, r.first_line, r.last_line) for r in license_matches(docs).collect())
    lines = wrapped.split("\n")
    assert got == [(1, "MIT", 1, 1), (2, "MIT", 2, len(lines) - 3), (6, "CC-BY-NC-4.0", 0, 0), (6, "CC-BY-NC-4.0", 0, 0)]
    assert license_matches(docs.limit(0)).count() == 0


def test_sibling_licences_are_told_apart(spark):
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} "
           "as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
           "the following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice.\n")
    more = "3. The names of its contributors may not be used to endorse or promote products derived from this software.\n"
    texts = {"GPL-2.0-or-later": gnu.format("General Public License", 2), "GPL-3.0-or-later": gnu.format("General Public License", 3),
             "LGPL-2.1-or-later": gnu.format("Lesser General Public License", 2.1),
             "LGPL-3.0-or-later": gnu.format("Lesser General Public License", 3),
             "AGPL-3.0-or-later": gnu.format("Affero General Public License", 3),
             "BSD-2-Clause": bsd, "BSD-3-Clause": bsd + more}
    docs = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    assert {(r.doc_id, r.license) for r in license_matches(docs).collect()} == {(name, name) for name in texts}


def test_notices_among_other_words(spark):
    body = next(text for name, text in TEMPLATES if name == "MIT" and len(text) > 200)
    comment = "/*\n * Copyright (c) 2019 A. Author\n *\n * " + body.replace(", ", ",\n * ") + "\n *\n * More text.\n */\nint x;"
    # Made-up notices.
    docs = spark.createDataFrame([
        (1, "Copyright (c) 2019 Jane Doe, İİ. Licensed under the MIT License."), (2, comment),
        (3, "Some words first, then this: " + body + " And many other words follow in the same line, " * 9),
        (4, "The code is licensed under the MIT License. The text is licensed under CC BY 4.0. Both are free.")],
        "doc_id long, text string")
    got = sorted((r.doc_id, r.license, r.first_line) for r in license_matches(docs).collect())
    assert got == [(1, "MIT", 0), (2, "MIT", 3), (3, "MIT", 0), (4, "CC-BY-4.0", 0), (4, "MIT", 0)]


def test_reserved_rights_are_found(spark):
    docs = spark.createDataFrame([(1, "A text.\nAll rights reserved.\n"), (2, "All rights are equal.")], "doc_id long, text string")
    assert [tuple(r)[:2] for r in license_matches(docs).collect()] == [(1, "LicenseRef-All-Rights-Reserved")]


def test_versions_restrictions_and_denials_name_the_licence(spark):
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    late = bsd + "\n1. Source code must retain the above copyright notice.\n" + "Some remark.\n" * 600 + (
        "3. The names of its contributors may not be used to endorse or promote products.")
    cases = {
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": ["CC-BY-NC-4.0"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        "Licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 3.0 licence": ["CC-BY-NC-ND-3.0"],
        "This work is licensed under the GNU General Public License, version 3 only.": ["GPL-3.0"],
        "This work is licensed under the GNU Lesser General Public License, version 2.1 only.": ["LGPL-2.1"],
        "This work is licensed under the GNU General Public License, version 2 or any later version.": ["GPL-2.0-or-later"],
        "Licensed under the Apache License, Version 1.1": ["Apache-1.1"],
        "Licensed under the Apache License, Version 2.0": ["Apache-2.0"],
        "Subject to the terms of the Mozilla Public License, v. 1.1": ["MPL-1.1"],
        "Licensed under CC BY-NC 4.0.\nNd then other words": ["CC-BY-NC-4.0"],
        "This code is not licensed under the MIT License": [],
        "It isn't released under the MIT License.": [],
        "Licensed under the BSD License": ["BSD"],
        "Licensed under the BSD 2-Clause License": ["BSD-2-Clause"],
        "Licensed under the Eclipse Public License v2.0": ["EPL-2.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        late: ["BSD-3-Clause"]}
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    got = {i: [] for i in range(len(cases))}
    for row in license_matches(docs).collect():
        got[row.doc_id].append(row.license)
    assert {text[:99]: got[i] for i, text in enumerate(cases)} == {text[:99]: names for text, names in cases.items()}


def test_runs_match_brute_force():
    """Every run that starts with a template's bigram and reaches the coefficient is found, or overlaps a better one."""
    index = LicenseIndex(TEMPLATES, 0.8)
    rng = random.Random(1)
    texts = [text for _, text in TEMPLATES]
    for _ in range(60):
        words = []
        for _ in range(4):
            words += [rng.choice("some other words of the license under".split()) for _ in range(rng.randrange(12))]
            part = rng.choice(texts).split()
            part[rng.randrange(len(part))] = "changed"
            words += part
        text = " ".join(words)
        plain = plain_words(text)
        found = [(start, end) for _, _, start, end in index.runs(text)]
        for _, template in TEMPLATES:
            length, pairs = len(plain_words(template)), bigrams(template)
            for a in range(len(plain) - length + 1):
                own = {(x[0], y[0]) for x, y in zip(plain[a:a + length], plain[a + 1:a + length])}
                opens = (plain[a][0], plain[a + 1][0]) in pairs
                if opens and 2 * len(own & pairs) / (len(own) + len(pairs)) >= 0.8:
                    assert any(start < plain[a + length - 1][2] and end > plain[a][1] for start, end in found)
