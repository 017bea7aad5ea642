"""Licences of files: from their own notices, or else from the nearest licence file above them.

A passage of a file is compared with templates of licence notices by the cosine
of sparse TF-IDF vectors. Term frequencies over all files set the weights. What
a licence file says holds for its directory and all below, until another one
says otherwise.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entityflow.llm.tables import land

LEAST_COSINE = 0.6
LICENCE_FILES = r"(?i)(^|/)(un)?(licen[cs]e|copying|copyright|notice)[^/]*$"
TERM = r"[a-z0-9]+(?:\.[0-9]+)*"

# Common wordings of licence notices, by SPDX identifier.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT license. See the license file in the project root for license information."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction, including without limitation the rights to "
        "use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software.",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: redistributions of source code must retain the above copyright notice.",
    ),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    ),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("ISC", "Licensed under the ISC License."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("proprietary", "All rights reserved."),
]
for _licence, _name in [
    ("GPL-2.0", "General"), ("GPL-3.0", "General"), ("LGPL-2.0", "Library General"), ("LGPL-2.1", "Lesser General"),
    ("LGPL-3.0", "Lesser General"), ("AGPL-3.0", "Affero General"), ("GPL", "General"), ("LGPL", "Lesser General"), ("AGPL", "Affero General"),
]:
    _version = _licence.partition("-")[2].removesuffix(".0")
    TEMPLATES += [
        (_licence, f"This work is licensed under the GNU {_name} Public License" + (f", version {_version}." if _version else ".")),
        (
            _licence,
            f"This {'library' if _licence[0] == 'L' else 'program'} is free software: you can redistribute it and/or modify it under the "
            f"terms of the GNU {_name} Public License as published by the Free Software Foundation"
            + (f", either version {_version} of the License, or any later version." if _version else "."),
        ),
    ]
for _version in ("4.0", "3.0"):
    for _short, _long in [
        ("BY", ""), ("BY-SA", "-ShareAlike"), ("BY-NC", "-NonCommercial"), ("BY-ND", "-NoDerivatives"),
        ("BY-NC-SA", "-NonCommercial-ShareAlike"), ("BY-NC-ND", "-NonCommercial-NoDerivatives"),
    ]:
        TEMPLATES += [
            (f"CC-{_short}-{_version}", f"Licensed under CC {_short} {_version}."),
            (f"CC-{_short}-{_version}", f"This work is licensed under a Creative Commons Attribution{_long} {_version} International License."),
        ]
TAG = "SPDX-License-Identifier: "
TEMPLATES += [
    (licence, TAG + licence) for licence in dict(TEMPLATES) if licence not in ("proprietary", "GPL", "LGPL", "AGPL")
]

# Terms that tell the licences of a family apart, by the part of the identifier that they stand for.
KINDS = {
    "GPL": {"LGPL": ["lesser", "library", "lgpl"], "AGPL": ["affero", "agpl"]},
    "CC": {"SA": ["sa", "sharealike", "alike"], "NC": ["nc", "noncommercial", "non"], "ND": ["nd", "noderivatives", "noderivs"]},
}
VERSIONS = {v: [v, f"v{v}", *([v[0], f"v{v[0]}"] if v.endswith(".0") else [])] for v in ("2.0", "2.1", "3.0", "4.0")}


def template_rules(licence: str, words: str) -> tuple[list[list[str]], list[str]]:
    """As :func:`distinguishing_terms`. Tags differ in the identifier only, so all its terms are needed too."""
    needed, never = distinguishing_terms(licence)
    own = re.findall(TERM, words.removeprefix(TAG).lower()) if words.startswith(TAG) else []
    return [*needed, *([term] for term in own)], never


def distinguishing_terms(licence: str) -> tuple[list[list[str]], list[str]]:
    """Groups of terms of which a notice of the licence holds one each, and terms that it never holds."""
    parts = licence.split("-")
    family = "GPL" if parts[0].endswith("GPL") else parts[0]
    if family not in KINDS:
        return [], []
    needed = [terms for part, terms in KINDS[family].items() if part in parts]
    # A program's notice may call it a library, so that word alone does not rule out the general licence.
    never = [term for part, terms in KINDS[family].items() if part not in parts for term in terms if term != "library"]
    if parts[-1] in VERSIONS:
        return [*needed, VERSIONS[parts[-1]]], never
    return needed, never + [term for terms in VERSIONS.values() for term in terms]


def weigh_templates(
    templates: list[tuple[str, str]], files: int, holding: dict[str, int]
) -> tuple[list[tuple[int, str, str, float]], dict[str, float]]:
    """Unit vectors of the templates (number, licence, term, weight), and the inverse frequency of each term."""
    inverse = {}
    rows = []
    for number, (licence, words) in enumerate(templates):
        counts = Counter(re.findall(TERM, words.lower()))
        inverse |= {term: math.log((1 + files) / (1 + holding.get(term, 0))) + 1 for term in counts}
        norm = math.sqrt(sum((n * inverse[term]) ** 2 for term, n in counts.items()))
        rows += [(number, licence, term, n * inverse[term] / norm) for term, n in counts.items()]
    return rows, inverse


def telling_terms(vectors: list[tuple[int, str, str, float]], least_cosine: float) -> set[str]:
    """Terms of which a passage must hold one to be near any template: without them too little of a vector is left."""
    by_template: dict[int, list[tuple[float, str]]] = {}
    for number, _, term, weight in vectors:
        by_template.setdefault(number, []).append((weight, term))
    terms = set()
    for weights in by_template.values():
        left = 1.0
        for weight, term in sorted(weights, reverse=True):
            if left < least_cosine**2:
                break
            terms.add(term)
            left -= weight**2
    return terms


def _terms(text: str | Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(f"({TERM})"))


def _directory(path: str | Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan_licences(
    files: DataFrame,
    templates: list[tuple[str, str]] = TEMPLATES,
    least_cosine: float = LEAST_COSINE,
    text: str = "text",
    path: str = "path",
    file_id: str = "doc_id",
) -> DataFrame:
    """One row per file: its id, ``path``, ``licence``, ``cosine``, ``found_in`` and ``licence_path``.

    ``found_in`` is ``notice`` if a line or paragraph of the file itself matches
    a template and has the terms that tell its licence from others of the family,
    ``directory`` if the licence comes from the licence file at
    ``licence_path`` in the nearest directory above, and null if neither does.
    Of several matches the nearest template counts, then the first licence by
    name; of several licence files in a directory the one that matches best,
    then the first path.

    A null text or path counts as empty. Repeated rows are files of their own.
    An empty table gives an empty result; other columns are ignored.
    """
    spark = files.sparkSession
    rows = files.select(
        F.col(file_id).alias("file_id"), F.coalesce(F.col(path), F.lit("")).alias("path"), F.coalesce(F.col(text), F.lit("")).alias("text")
    )
    vocabulary = sorted({term for _, words in templates for term in re.findall(TERM, words.lower())})
    # Every template term of a file counts once; there are no more groups than terms.
    held = rows.select(F.explode(F.array_intersect(F.split(F.lower("text"), r"[^a-z0-9.]+|\.(?![0-9])"), F.array(*map(F.lit, vocabulary)))).alias("term"))
    holding = {r["term"]: r["count"] for r in held.groupBy("term").count().collect()}
    vectors, inverse = weigh_templates(templates, rows.count(), holding)
    telling = "|".join(map(re.escape, sorted(telling_terms(vectors, least_cosine))))
    telling = rf"(?i)(?<![a-z0-9])(?:{telling})(?![a-z0-9])"

    lines, paragraphs = F.split("text", "\n"), F.split("text", r"\n\s*\n")
    passages = F.array_distinct(F.filter(F.concat(lines, paragraphs), lambda passage: passage.rlike(telling)))
    found = land(
        rows.select(
            F.monotonically_increasing_id().alias("row_id"),
            "file_id",
            "path",
            F.when(F.col("text").rlike(telling), passages).alias("passages"),
        ),
        "licence_passages",
    )
    terms = found.select("row_id", F.posexplode("passages").alias("passage", "text")).select("row_id", "passage", F.explode(_terms("text")).alias("term"))
    counts = terms.groupBy("row_id", "passage", "term").agg(F.count("*").alias("n"))
    # Both tables hold the template terms only.
    known = F.broadcast(spark.createDataFrame(list(inverse.items()), "term string, inverse double"))
    near = F.broadcast(spark.createDataFrame(vectors, "template int, licence string, term string, part double"))
    unknown = math.log(1 + max(1, sum(holding.values()))) + 1
    weights = counts.join(known, "term", "left").withColumn("weight", F.col("n") * F.coalesce("inverse", F.lit(unknown)))
    rules = [(number, *template_rules(*template)) for number, template in enumerate(templates)]
    telling_apart = sorted({term for _, needed, never in rules for term in [*sum(needed, []), *never]})
    norms = weights.groupBy("row_id", "passage").agg(
        F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"),
        F.collect_set(F.when(F.col("term").isin(telling_apart), F.col("term"))).alias("marks"),
    )
    rules = F.broadcast(spark.createDataFrame(rules, "template int, needed array<array<string>>, never array<string>"))
    cosines = (
        weights.join(near, "term")
        .groupBy("row_id", "passage", "template", "licence")
        .agg(F.sum(F.col("weight") * F.col("part")).alias("dot"))
        .join(norms, ["row_id", "passage"])
        .join(rules, "template")
        .where(F.forall("needed", lambda terms: F.arrays_overlap(terms, "marks")) & ~F.arrays_overlap("never", "marks"))
        .select("row_id", "licence", F.round(F.col("dot") / F.col("norm"), 6).alias("cosine"))
        .where(F.col("cosine") >= least_cosine)
    )
    best = cosines.groupBy("row_id").agg(F.min(F.struct((-F.col("cosine")).alias("rank"), "licence", "cosine")).alias("own"))
    files = land(found.drop("passages").join(best, "row_id", "left").withColumn("directory", _directory("path")), "licence_notices")

    granted = (
        files.where(F.col("own").isNotNull() & F.col("path").rlike(LICENCE_FILES))
        .groupBy("directory")
        .agg(F.min(F.struct("own.rank", "path", "own.licence", "own.cosine")).alias("grant"))
    )
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above")))
    inherited = (
        files.select("directory").distinct()
        .select("directory", F.inline(above))
        .join(granted.withColumnRenamed("directory", "above"), "above")
        .groupBy("directory")
        .agg(F.max_by("grant", "depth").alias("grant"))
    )
    own, grant = F.col("own").isNotNull(), F.col("grant").isNotNull()
    return files.join(inherited, "directory", "left").select(
        F.col("file_id").alias(file_id),
        "path",
        F.coalesce("own.licence", "grant.licence").alias("licence"),
        F.coalesce("own.cosine", "grant.cosine").alias("cosine"),
        F.when(own, "notice").when(grant, "directory").alias("found_in"),
        F.when(own, F.col("path")).otherwise(F.col("grant.path")).alias("licence_path"),
    )
