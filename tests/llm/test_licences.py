"""Licence notices against a brute-force search over all windows of made-up texts."""

import random
import re

import pytest

from playmart.llm import licences
from playmart.llm.licence_texts import APACHE_2, BSD_2, BSD_3, GNU, ISC, MIT, NOTICES

RNG = random.Random(3)
SCHEMA = "doc_id bigint, text string, licence string"


def prose(n):
    return " ".join(RNG.choices("the of under terms license software version 2 3 copy public house river and to".split(), k=n))


def words_of(text):
    return re.findall(r"[^\W_]+", text.lower())


def pairs_of(words):
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def brute_force(text, min_dice=0.8):
    """Every window of every template, the best of overlapping ones kept from left to right."""
    pairs, found = pairs_of(words_of(text)), []
    for licence, wording in NOTICES:
        length = len(words_of(wording))
        wanted = set(pairs_of(words_of(wording)))
        for start, pair in enumerate(pairs):
            window = set(pairs[start:start + length - 1])
            dice = 2 * len(window & wanted) / (len(window) + len(wanted))
            if pair in wanted and dice >= min_dice:
                found.append((start, len(window & wanted), dice, length, licence))
    kept = []
    for window in sorted(found):
        if not kept or window[0] >= kept[-1][0] + kept[-1][3]:
            kept.append(window)
        elif (window[1], window[2], -window[0]) > (kept[-1][1], kept[-1][2], -kept[-1][0]):
            kept[-1] = window
    return {(start, licence, round(dice, 9)) for start, _, dice, _, licence in kept}


def found_in(spark, texts):
    rows = spark.createDataFrame([(n, text, "clash") for n, text in enumerate(texts)], SCHEMA)
    return licences.find_licences(rows).collect()


@pytest.mark.parametrize("text,licence", [
    (MIT, "MIT"), ("SPDX-License-Identifier: MIT", "MIT"), ("// SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0-or-later"),
    ("Copyright (c) 2020 X. Released under the MIT License.", "MIT"),
    ("Licensed under the Apache\n * License, Version 2.0", "Apache-2.0"), (APACHE_2, "Apache-2.0"),
    (BSD_2, "BSD-2-Clause"), (BSD_3.replace("the copyright holder", "Example Inc."), "BSD-3-Clause"), (ISC, "ISC"),
    ("This program is free software: " + GNU.format(name="General Public License", version="3"), "GPL-3.0"),
    ("This work is licensed under the GNU General Public License, version 3.", "GPL-3.0"),
    ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
])
def test_usual_notices_are_named(spark, text, licence):
    found = found_in(spark, [text, "We went " + text + " and came home."])
    assert sorted((row.doc_id, row.licence) for row in found) == [(0, licence), (1, licence)]


def test_notices_equal_brute_force(spark):
    texts = [None, "", "MIT", "under the", prose(30_000)]
    for _ in range(60):
        parts = []
        for _ in range(RNG.randint(0, 4)):
            words = RNG.choice(NOTICES)[1].split()
            for _ in range(RNG.randint(0, max(1, len(words) // 6))):
                words[RNG.randrange(len(words))] = RNG.choice(["other", "the", "License,"])
            parts += [" ".join(words), prose(RNG.choice([0, 1, 25]))]
        texts.append("\n".join(parts))
    expected = {(n, *hit) for n, text in enumerate(texts) if text for hit in brute_force(text)}
    found = found_in(spark, texts + texts[-3:-2])
    copies = {(len(texts), *hit) for hit in brute_force(texts[-3])}
    assert {(r.doc_id, r.first_word, r.licence, round(r.dice, 9)) for r in found} == expected | copies
    assert len(found) == len(expected | copies) > 60


def test_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, "under the MIT License", None)] * 3, SCHEMA)
    assert [tuple(row) for row in licences.find_licences(rows).collect()] == [(1, 0, "MIT", 1.0, "under the mit license")]
    assert licences.find_licences(rows.limit(0)).count() == 0
