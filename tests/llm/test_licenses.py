"""License notices among ordinary sentences; the texts are made up for the test."""

import random

from riverbed.llm import licenses
from riverbed.llm.licenses import FULL_TEXTS, NOTICES, WORD, WORDINGS, find_licenses

TEXTS = {
    1: ("Some prose.\nReleased under the MIT License.\nMore.", ["MIT"]),
    2: ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
    3: ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
    4: ("This work is licensed under the GNU General Public License, version 2.", ["GPL-2.0"]),
    5: ("Licensed under CC BY-NC 4.0.\nLicensed under CC BY 4.0.", ["CC-BY-NC-4.0", "CC-BY-4.0"]),
    6: ("He lost his driving license in the copyright office and never went back there.", []),
    7: ("word " * 60_000 + "and so on. Released under the MIT License. " + "Word " * 60_000, ["MIT"]),
    8: (None, []), 9: ("", []),
}


def test_notices_and_odd_rows(spark):
    df = spark.createDataFrame([*((i, t, "x") for i, (t, _) in TEXTS.items()), (None, TEXTS[1][0], None)], "doc_id long, text string, license string")
    rows = sorted(find_licenses(df).collect(), key=lambda r: (r.doc_id or 0, r.start))
    got = {}
    for r in rows:
        got.setdefault(r.doc_id, []).append(r.license)
    assert got == {i: names for i, (_, names) in TEXTS.items() if names} | {None: ["MIT"]}
    assert all(r.exact for r in rows)
    assert TEXTS[1][0][rows[1].start:rows[1].end] == "Released under the MIT License."
    assert find_licenses(df.limit(0)).count() == 0


def test_notices_inside_paragraphs(spark):
    prose = "The river was low that summer and the boats stayed in the harbour. "
    mit, bsd, cc = NOTICES["MIT"] + ".", NOTICES["BSD-3-Clause"] + ".", "Licensed under CC BY 4.0."
    texts = {
        1: (prose * 2 + "Released under the MIT License. " + prose, ["Released under the MIT License."]),
        2: ("Copyright 2024 Jane Doe. Licensed under the MIT License.", ["Licensed under the MIT License."]),
        3: (prose + bsd + " " + prose, [bsd]),
        4: (f"{mit} {cc}", [mit, cc]),
        5: (f"{prose}She had a license. {mit} {prose * 8}", [mit]),
        6: (prose + "He lost his driving license in the copyright office. " + prose, []),
    }
    df = spark.createDataFrame([(i, t) for i, (t, _) in texts.items()], "doc_id long, text string")
    got = {i: [] for i in texts}
    for r in sorted(find_licenses(df).collect(), key=lambda r: (r.doc_id, r.start)):
        got[r.doc_id].append(texts[r.doc_id][0][r.start:r.end])
    assert got == {i: found for i, (_, found) in texts.items()}


def wrapped(text, width):
    """A text in lines of a comment."""
    lines, line = [], "#"
    for word in text.split():
        if len(line) + len(word) > width:
            lines.append(line)
            line = "#"
        line += " " + word
    return "\n".join([*lines, line])


def test_names_versions_and_missing_words_decide():
    known = licenses.Notices(WORDINGS)
    for text in ("Licensed under the Apache License, Version 1.1.", "Licensed under the GNU General Public License, version 1.", "Licensed under CC BY 3.0.",
                 "All copyright and related rights reserved.", "Redistribution and use", "Permission is hereby granted, free of charge, to any person"):
        assert list(known.find(text)) == [], text


def test_notices_over_several_lines_are_one():
    known = licenses.Notices(WORDINGS)
    for name, text in FULL_TEXTS:
        lines = wrapped(text, 70)
        found = list(known.find(f"Copyright 2024 Jane Doe\n\n{lines}\n\nimport os\n"))
        assert [(v[0], v[2], v[3]) for _, _, v in found] == [(name, [], [])], name
    header = "\n".join(["Licensed under the Apache License, Version 2.0 (the \"License\");", "you may not use this file except in compliance with the License.",
                        "You may obtain a copy of the License at", "", "    http://www.apache.org/licenses/LICENSE-2.0"])
    assert [(a, b, v[0], v[2:]) for a, b, v in known.find(header)] == [(0, len(header), "Apache-2.0", ([], []))]


def test_ranking_by_compression_finds_the_closest_wording():
    """Blocks with changed words, compared with every wording."""
    rng, known = random.Random(5), licenses.Notices(WORDINGS)
    for _ in range(300):
        name, text = rng.choice(WORDINGS)
        words = text.split()
        for _ in range(rng.randint(0, max(1, len(words) // 12))):
            words[rng.randrange(len(words))] = rng.choice(["software", "work", "the", "2.0", "3", "GNU", "notice"])
        block = " ".join(words)
        held = WORD.findall(block.lower())
        every = [(sum(map(len, d)), n) for n, w in known.wordings if (d := licenses.differences(held, w))]
        got = known.judge(block)
        least = min(every, default=(None, None))[0]
        assert (got is None) == (not every), block
        assert got is None or (len(got[2]) + len(got[3]), got[0]) in [e for e in every if e[0] == least], block
