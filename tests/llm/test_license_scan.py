from __future__ import annotations

import re

from shopstream.llm.license_scan import STATEMENTS, known_statements, scan_licenses
from tests.llm.samples import documents, odd_texts, prose


def shingles(text: str) -> list:
    words = re.findall("[a-z0-9]+", text.lower().replace("spdx-license-identifier", "spdx license identifier names"))
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def test_every_statement_is_found_wherever_it_stands(spark):
    texts, expected = odd_texts(), set()
    for name, statement in STATEMENTS.items():
        for before in (0, 3, 50, 1003):
            expected.add((len(texts), name))
            texts.append(f"{prose(before, before)}\n{statement.upper() if before == 3 else statement}\n{prose(9, 200)}")
    half = " ".join(STATEMENTS["BSD"].split()[:12])
    texts += [prose(5, 30) + " " + half, "licensed under the", "the MIT License was released"]
    rows = scan_licenses(documents(spark, texts)).collect()
    assert {(r.doc_id, r.license) for r in rows} == expected and len(rows) == len(expected)
    assert all(r.containment == 1.0 for r in rows)


def test_edited_statements_need_three_quarters_of_the_shingles(spark):
    words = STATEMENTS["BSD"].split()
    texts = [" ".join(words[:n]) + " " + prose(n, 40) for n in range(5, len(words) + 1)]
    wanted = set(shingles(STATEMENTS["BSD"]))
    expected = {i for i, t in enumerate(texts) if len(wanted & set(shingles(t))) >= 0.75 * len(wanted)}
    assert {r.doc_id for r in scan_licenses(documents(spark, texts)).collect()} == expected


def test_usual_wordings_headers_and_full_texts(spark):
    known = [(name, text) for name, text in known_statements() if len(shingles(text))]
    assert {("MIT", "SPDX-License-Identifier: MIT"), ("ISC", "SPDX-License-Identifier: ISC")} <= set(known)
    known += [("MIT", "Licensed under the MIT License"), ("LGPL-3.0", "It is covered by the GNU Lesser General Public License, version 3."),
              ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as"
               " published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.")]
    texts = [f"{prose(i, 7 * i % 90)}\n{text}\n{prose(i + 1, 50)}" for i, (_, text) in enumerate(known)]
    found = {}
    for row in scan_licenses(documents(spark, texts)).collect():
        found.setdefault(row.doc_id, set()).add(row.license)
    # A full text may quote the notices of others.
    wrong = [(name, text[:90], found.get(i)) for i, (name, text) in enumerate(known)
             if name not in found.get(i, ()) or len(text) < 1000 and found[i] != {name}]
    assert not wrong


def test_empty_tables(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
    assert scan_licenses(documents(spark, ["x"]), {"short": "two words"}).count() == 0
