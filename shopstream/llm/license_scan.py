"""Finding license statements in documents.

Texts are cut into overlapping windows, sized so that any statement lies whole
inside one. MinHash bands look up the statements that a window may hold, and the
share of the statement's shingles that the window really has decides. Windows
are made only where a document has one of the shingles that no statement can do
without.

Known statements are short notices in their usual wordings, the standard headers
and the full texts in the folder ``licenses``.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.sources.tables import read_table

#: The best-known notice of each license.
STATEMENTS = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
#: GNU licenses by kind and version.
GNU = {
    "GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"), "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"), "AGPL-3.0": ("Affero General", "3"),
}
GNU_NOTICES = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as published by"
    " the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
    "This work is licensed under the GNU {kind} Public License, version {version}.",
    "GNU {kind} Public License version {version}",
    "GNU {kind} Public License v{version}",
    "under the GNU {short} version {version}",
    "under the GNU {short} v{version}",
    "under the {short} version {version}",
)
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_NOTICES = (
    "under a Creative Commons {name} {version} {scope} License", "under the Creative Commons {name} {version} {scope} License",
    "under a Creative Commons {name} {version} License", "Creative Commons {name} {version}",
    "under CC {short} {version}", "creativecommons.org/licenses/{short}/{version}",
)
#: Names so short that a notice needs the word before "under" to be told from other text.
SHORT_NAMES = {"MIT": ("the MIT License", "an MIT License", "the MIT/X11 License"), "ISC": ("the ISC License",), "BSD": ("the BSD License", "a BSD License")}
VERBS = ("licensed", "released", "distributed", "available", "published", "provided", "is", "are", "made", "code", "software", "project")
OTHER_NOTICES = {
    "Apache-2.0": ("under the Apache License, Version 2.0", "under the Apache License 2.0", "under the Apache 2.0 License", "under the Apache License v2.0",
                   "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    "BSD": ("under the BSD 3-Clause License", "under the BSD 2-Clause License", "under the 3-Clause BSD License", "under the 2-Clause BSD License", "under a BSD-style License"),
    "MIT": ("under the terms of the MIT License",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0", "the Mozilla Public License v2.0"),
    "CC0-1.0": ("under the CC0 1.0 Universal", "CC0 1.0 Universal Public Domain Dedication", "creativecommons.org/publicdomain/zero/1.0"),
}
WIDTH = 5
PERCENT = 75
#: One hash a band. A window shares at least a quarter of all shingles with a
#: statement it holds, so the chance that no band meets is 0.75 ** 64, or 1e-8.
BANDS = 64


def known_statements() -> list[tuple[str, str]]:
    """``(license, statement)`` of all notices, headers and full texts."""
    found = list(STATEMENTS.items())
    for name, (kind, version) in GNU.items():
        found += [(name, notice.format(kind=kind, version=version, short=name.split("-")[0])) for notice in GNU_NOTICES]
    for short, name in CREATIVE_COMMONS.items():
        for version, scope in (("4.0", "International"), ("3.0", "Unported")):
            found += [(f"CC-{short}-{version}", n.format(name=name, short=short, version=version, scope=scope)) for n in CREATIVE_COMMONS_NOTICES]
    found += [(name, f"{verb} under {words}") for name, forms in SHORT_NAMES.items() for words in forms for verb in VERBS]
    found += [(name, notice) for name, notices in OTHER_NOTICES.items() for notice in notices]
    identified = {"BSD": ("BSD-2-Clause", "BSD-3-Clause")}
    found += [(name, f"SPDX-License-Identifier: {key}") for name in sorted({n for n, _ in found}) for key in identified.get(name, (name,))]
    texts = sorted((Path(__file__).parent / "licenses").glob("*.txt"))
    return list(dict.fromkeys(found)) + [(file.stem, file.read_text(encoding="utf-8")) for file in texts]


def _rivals(wanted: list[set[int]]) -> list[int]:
    """Group of each statement; statements that mostly hold each other's shingles share one."""
    group = list(range(len(wanted)))
    for i, a in enumerate(wanted):
        for j, b in enumerate(wanted[:i]):
            if group[i] != group[j] and 2 * len(a & b) >= min(len(a), len(b)):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return group


def _holds(column: str, shingles: set[int]) -> Column:
    """Whether the array ``column`` has one of the ``shingles``."""
    return F.expr(f"exists({column}, h -> h in ({', '.join(f'{h}L' if h > -(1 << 63) else 'bigint(-9223372036854775808)' for h in sorted(shingles))}))")


def _shingles(text: Column) -> Column:
    """Hashes of the runs of WIDTH words in lower case; words are runs of a-z and 0-9.

    The name of an SPDX tag counts as four words, so that with the shortest license it has WIDTH.
    """
    text = F.replace(F.lower(text), F.lit("spdx-license-identifier"), F.lit("spdx license identifier names"))
    words = F.filter(F.split(text, "[^a-z0-9]+"), lambda w: w != "")
    runs = F.when(F.size(words) >= WIDTH, F.sequence(F.lit(1), F.size(words) - WIDTH + 1)).otherwise(F.array().cast("array<int>"))
    # Words are bound once, not found again for every run.
    bound = F.transform(F.array(F.struct(words.alias("w"), runs.alias("r"))), lambda x: F.transform(
        x["r"], lambda i: F.xxhash64(*(F.element_at(x["w"], i + k) for k in range(WIDTH)))))
    return F.element_at(bound, 1)


def _bands(shingles: Column) -> Column:
    """Smallest hash under each of BANDS orders of the shingles."""
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda band: F.array_min(F.transform(shingles, lambda h: F.xxhash64(h, band))))


def scan_licenses(docs: DataFrame, statements: dict[str, str] | None = None) -> DataFrame:
    """``(doc_id, license, containment, first_word)`` of the statements found in documents ``(doc_id, text)``.

    A statement counts as found where a window has PERCENT per cent or more of
    its shingles; the best window gives the containment, and its first word the
    place. Where statements differ in little, such as a version, only the best
    contained one counts at each place. Null and short texts hold none. Rows
    that repeat a doc_id are one document. Statements of fewer than WIDTH words
    cannot be found.
    """
    spark = docs.sparkSession
    pairs = known_statements() if statements is None else list(statements.items())
    known = spark.createDataFrame(pairs, "license string, statement string")
    known = known.select("license", F.array_distinct(_shingles(F.col("statement"))).alias("wanted")).where(F.size("wanted") > 0)
    wanted = known.collect()  # one row a statement
    if not wanted:
        return docs.limit(0).selectExpr("doc_id", "'' as license", "0D as containment", "0 as first_word")
    steps = [1 << (len(row.wanted) - 1).bit_length() for row in wanted]
    # A window without any of these has less than PERCENT of the statement.
    needed: dict[int, set[int]] = {}
    for row, step in zip(wanted, steps):
        n = len(row.wanted)
        needed.setdefault(step, set()).update(sorted(row.wanted)[: n - -(-n * PERCENT // 100) + 1])
    rows = [(i, row.license, rival, step, row.wanted) for i, (row, rival, step) in enumerate(zip(wanted, _rivals([set(r.wanted) for r in wanted]), steps))]
    known = spark.createDataFrame(rows, "statement int, license string, rival int, step int, wanted array<long>")
    found = docs.select("doc_id", _shingles(F.col("text")).alias("shingles")).where(_holds("shingles", set().union(*needed.values())))
    # Windows of twice the size, each half a window after the last, hold every stretch of that size whole.
    sizes = F.array_compact(F.array(*(F.when(_holds("shingles", keys), F.lit(step)) for step, keys in sorted(needed.items()))))
    found = found.withColumn("step", F.explode(sizes))
    found = found.withColumn("first_word", F.explode(F.sequence(F.lit(1), F.size("shingles"), F.col("step"))))
    found = found.select("doc_id", "step", "first_word", F.slice("shingles", F.col("first_word"), 2 * F.col("step")).alias("window"))
    of_step = F.lit(False)
    for step, keys in needed.items():
        of_step = F.when(F.col("step") == step, _holds("window", keys)).otherwise(of_step)
    banded = found.where(of_step).select("*", F.posexplode(_bands(F.col("window"))).alias("band", "low"))
    table = known.select("statement", "step", F.posexplode(_bands(F.col("wanted"))).alias("band", "low"))
    hits = banded.join(F.broadcast(table), ["step", "band", "low"]).drop("step").join(F.broadcast(known), "statement")
    share = F.size(F.array_intersect("window", "wanted")) / F.size("wanted")
    hits = hits.select("doc_id", "license", "rival", "step", "first_word", share.alias("containment")).where(F.col("containment") * 100 >= PERCENT)
    # The next windows overlap this one and may hold what tells two rivals apart.
    around = Window.partitionBy("doc_id", "rival", "step").orderBy(F.expr("(first_word - 1) div step")).rangeBetween(-1, 1)
    hits = hits.distinct().withColumn("top", F.max("containment").over(around)).where("containment = top")
    best = F.max(F.struct("containment", (-F.col("first_word")).alias("place"))).alias("best")
    return hits.groupBy("doc_id", "license").agg(best).select("doc_id", "license", "best.containment", (-F.col("best.place")).alias("first_word"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License statements in every document."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
