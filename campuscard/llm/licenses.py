"""Which licence holds for each file of a collection.

A file names its licence by an SPDX line, by a notice, or by being the licence
itself.  Notices may be wrapped over several lines, so blocks of consecutive
lines are compared with the usual notices, and whole licence files with full
licence texts: both are sparse TF-IDF vectors, and the template that covers
most of the file's words at a similarity above a threshold names the licence.
A licence file speaks for its folder: files without a notice of their own take
the licence of the nearest folder above them that has one, found by joining
the paths of their folders.

Everything is column expressions and joins.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import reduce
from importlib import resources
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuscard.llm.texts import saved

GNU = """Licensed under the GNU {0}General Public License, version {1}

This work is licensed under the GNU {0}General Public License, version {1}

GNU {0}General Public License Version {1}, {2}

This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0}General Public
License as published by the Free Software Foundation, either version {1} of the License, or (at your option) any later
version."""
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met"""
#: Notices by SPDX name, with blank lines between them.  "GPL" and "LGPL" are notices without a version.
TEMPLATES = {
    "MIT": """Released under the MIT License

The MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0

Apache License Version 2.0, January 2004

Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License.""",
    "GPL": "GNU General Public License\n\nLicensed under the GNU General Public License",
    "GPL-2.0": GNU.format("", "2", "June 1991"),
    "GPL-3.0": GNU.format("", "3", "29 June 2007"),
    "AGPL-3.0": GNU.format("Affero ", "3", "19 November 2007"),
    "LGPL": "GNU Lesser General Public License\n\nLicensed under the GNU Lesser General Public License",
    "LGPL-2.1": GNU.format("Lesser ", "2.1", "February 1999"),
    "LGPL-3.0": GNU.format("Lesser ", "3", "29 June 2007"),
    "MPL-1.1": """Licensed under the Mozilla Public License, version 1.1

The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this
file except in compliance with the License.""",
    "MPL-2.0": """Licensed under the Mozilla Public License, version 2.0

This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.""",
    "EPL-2.0": """Licensed under the Eclipse Public License, version 2.0

This program and the accompanying materials are made available under the terms of the Eclipse Public License v. 2.0""",
    "BSD-2-Clause": "Released under the 2-Clause BSD License\n\n" + BSD,
    "BSD-3-Clause": """Released under the 3-Clause BSD License

Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.""",
    "ISC": """Released under the ISC License

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    **{f"CC-{short}-{version}": f"""Licensed under CC {short} {version}

Creative Commons {long} {version} {where}

This work is licensed under a Creative Commons {long} {version} {where} License"""
       for short, long in CREATIVE_COMMONS.items() for version, where in (("3.0", "Unported"), ("4.0", "International"))},
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0\n\nCreative Commons CC0 1.0 Universal",
    "All-rights-reserved": "All rights reserved",
}
#: Words of the templates that any text may hold; they weigh little.
ORDINARY = frozenset("""1 2 3 a above all and any are as at be by can do either except file following for free from in
    into is it its made may met name names nor not of on option or other person this that the to under use used
    whom with without work you""".split())
LITTLE = 0.5
TERM = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"
#: Where a notice may begin or end: line ends, sentence ends, and before the usual end of a copyright line.
PARTS = r"[\r\n]+|[.;]\s+|(?=all rights reserved)"
#: Parts of the longest notice; the MIT grant fills eight lines.
MOST_PARTS = 10
_ID = r"\(*[a-z0-9][a-z0-9.+-]*\)*"
SPDX = rf"(?i)spdx-license-identifier:[ \t]*({_ID}(?:[ \t]+(?:or|and|with)[ \t]+{_ID})*)"
LICENSE_FILE = r"(?i)^(licen[cs]es?|copying|notice|copyright)([._-][a-z0-9._-]+)?$"
THRESHOLD = 0.75


def full_texts() -> dict[str, str]:
    """Full licence texts by SPDX name.

    AGPL-3.0 is GPL-3.0 under another name and date, but for its section 13.
    """
    folder = resources.files("campuscard.llm.license_texts")
    texts = {p.name[:-4]: p.read_text(encoding="utf-8") for p in folder.iterdir() if p.name.endswith(".txt")}
    affero = texts["GPL-3.0"].replace("29 June 2007", "19 November 2007")
    affero = affero.replace("GNU GENERAL", "GNU AFFERO GENERAL").replace("GNU General", "GNU Affero General")
    affero = affero.replace("13. Use with the GNU Affero General", "13. Remote Network Interaction; Use with the GNU General")
    return texts | {"AGPL-3.0": affero}


def template_weights(templates: list[tuple[str, str]]) -> tuple[list[dict[str, float]], dict[str, float], float]:
    """Unit vectors of (licence, text) templates, the weight of each of their terms, and that of any other term."""
    terms = [Counter(re.findall(TERM, text.lower())) for _, text in templates]
    names = {name for name, _ in templates}
    spread = Counter(t for _, t in {(name, t) for (name, _), counts in zip(templates, terms) for t in counts})
    rare = 1 + math.log(1 + len(names))
    each = {t: LITTLE if t in ORDINARY else 1 + math.log((1 + len(names)) / (1 + n)) for t, n in spread.items()}
    vectors = []
    for counts in terms:
        raw = {t: (1 + math.log(n)) * each[t] for t, n in counts.items()}
        size = math.sqrt(sum(w * w for w in raw.values()))
        vectors.append({t: w / size for t, w in raw.items()})
    return vectors, each, rare


def signal_terms(vectors: list[dict[str, float]], threshold: float) -> set[str]:
    """Terms of which every block similar to a template has at least one.

    A block without some of a template's terms cannot reach the threshold once
    the weights of the others are too small together.  Short and ordinary words
    are only used where the rest does not suffice.
    """
    signals = set()
    for vector in vectors:
        left = 1.0
        for term, weight in sorted(vector.items(), key=lambda x: (x[0] in ORDINARY or len(x[0]) < 4, -x[1], x[0])):
            if math.sqrt(max(left, 0)) < threshold:
                break
            signals.add(term)
            left -= weight * weight
    return signals


def _any_of(terms: set[str]) -> str:
    return rf"(?<![a-z0-9])(?:{'|'.join(map(re.escape, sorted(terms)))})(?![a-z0-9])"


def notice_blocks(files: DataFrame, signals: set[str], known: set[str]) -> DataFrame:
    """``path, words`` of the blocks of consecutive parts in files (path, text) that may be a notice.

    They begin and end with a part that has a ``known`` term, since any other
    part only lowers the similarity, and hold one of the ``signals``.
    """
    lower = F.lower("text")
    files = files.where(reduce(or_, [lower.contains(t) for t in sorted(signals)]))  # spares many texts the slower steps
    parts = F.filter(F.split(lower, PARTS), lambda part: part.rlike("[a-z0-9]"))
    telling = _any_of(known)
    from_each = F.filter(F.transform(F.sequence(F.lit(1), F.size("parts")), lambda n: F.slice("parts", n, MOST_PARTS)),
                         lambda block: F.get(block, F.lit(0)).rlike(telling))
    longest = saved(files.select("path", parts.alias("parts")).where(F.size("parts") > 0)
                    .select("path", F.explode(from_each).alias("block"))
                    .where(F.array_join("block", " ").rlike(_any_of(signals))), "license-parts")
    blocks = (longest.select("path", "block", F.explode(F.sequence(F.lit(1), F.size("block"))).alias("n"))
              .where(F.get("block", F.col("n") - 1).rlike(telling)))
    return blocks.select("path", F.array_join(F.slice("block", F.lit(1), F.col("n")), " ").alias("words"))


def similar_templates(blocks: DataFrame, templates: list[tuple[str, str]], threshold: float) -> DataFrame:
    """``path, license, score, cover`` for the templates similar to a block (path, words) of a file.

    ``cover`` grows with the similarity and with the number of words alike.  One
    word alone names no licence ("mit" is a common word in German).
    Equal blocks, as copied notices are, are compared once.
    """
    vectors, each, rare = template_weights(templates)
    terms = (blocks.select("words").distinct()
             .select(F.xxhash64("words").alias("block"),
                     F.explode(F.regexp_extract_all("words", F.lit(f"({TERM})"), 1)).alias("term"))
             .groupBy("block", "term").agg(F.count(F.lit(1)).alias("times")))
    shares = F.broadcast(blocks.sparkSession.createDataFrame(  # the terms of the templates
        [(t, each[t], each[t] > LITTLE, [(i, v[t]) for i, v in enumerate(vectors) if t in v]) for t in each],
        "term string, weight double, telling boolean, shares array<struct<template int, share double>>"))
    terms = terms.join(shares, "term", "left").withColumn(
        "weight", (1 + F.log("times")) * F.coalesce("weight", F.lit(rare)))
    size = F.sqrt(F.sum(F.col("weight") ** 2))
    terms = saved(terms, "license-terms")
    names = F.array(*[F.lit(name) for name, _ in templates])
    scores = (terms.select("block", "weight", "telling", F.inline("shares")).groupBy("block", "template")
              .agg(F.sum(F.col("weight") * F.col("share")).alias("product"), F.count_if("telling").alias("alike"))
              .where("alike > 1")
              .join(terms.groupBy("block").agg(size.alias("size")), "block")
              .withColumn("score", F.least(F.lit(1.0), F.col("product") / F.col("size"))).where(F.col("score") >= threshold)
              .select("block", F.get(names, F.col("template")).alias("license"), "score",
                      (F.col("score") * F.col("product")).alias("cover")))
    best = F.max_by(F.struct("license", "score", "cover"), F.struct(F.round("cover", 9), "license"))
    scores = saved(scores.groupBy("block").agg(best.alias("best")).select("block", "best.*"), "license-blocks")
    return blocks.select("path", F.xxhash64("words").alias("block")).join(scores, "block").drop("block")


def declared(files: DataFrame, names: list[str]) -> DataFrame:
    """``path, license, score, cover`` from the first SPDX line of each file that has one.

    Licences are named without ``-only``, ``-or-later`` or ``+``, as in the templates.
    """
    found = F.regexp_extract("text", SPDX, 1)
    plain = F.regexp_replace(found, r"(?i)-only\b|-or-later\b|(?<=[0-9])\+", "")
    usual = F.create_map(*[F.lit(x) for name in names for x in (name.lower(), name)])
    return (files.where(F.lower("text").contains("spdx-license-identifier")).where(found != "")
            .select("path", F.coalesce(usual[F.lower(plain)], plain).alias("license"),
                    F.lit(1.0).alias("score"), F.lit(float("inf")).alias("cover")))


def file_notices(files: DataFrame, templates: dict[str, str], threshold: float) -> DataFrame:
    """``path, license, score`` of each file (path, text) that names its licence or is one."""
    notices = [(name, notice) for name, text in templates.items() for notice in text.split("\n\n")]
    vectors, each, _ = template_weights(notices)
    blocks = notice_blocks(files, signal_terms(vectors, threshold), set(each) - ORDINARY)
    whole = files.where(F.element_at(F.split("path", "/"), -1).rlike(LICENSE_FILE) & F.col("text").isNotNull())
    found = (similar_templates(blocks, notices, threshold)
             .unionByName(similar_templates(whole.select("path", F.lower("text").alias("words")),
                                            sorted(full_texts().items()), threshold))
             .unionByName(declared(files, list(templates))))
    best = F.min(F.struct((-F.round("cover", 9)).alias("order"), "license", "score"))
    return found.groupBy("path").agg(best.alias("best")).select("path", "best.license", "best.score")


def _folders(path: Column) -> Column:
    """All folders above a path, the top one ('') first."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, 1, n), "/"))


def scan_licenses(files: DataFrame, path_col: str = "path", text_col: str = "text",
                  templates: dict[str, str] | None = None, threshold: float = THRESHOLD) -> DataFrame:
    """``path, license, score, found_in`` for every path of ``files``.

    ``found_in`` is the file that holds the notice: the file itself, or the
    licence file of the nearest folder above it.  All three are null where
    neither has one.  Null texts have no notice; a repeated path counts once,
    with the best notice of its rows; a null path is left out.  Of several
    licence files in a folder the first by name speaks.
    """
    named = files.where(F.col(path_col).isNotNull()).select(F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    own = saved(file_notices(named, templates or TEMPLATES, threshold), "license-notices")
    name = F.element_at(F.split("path", "/"), -1)
    above = own.where(name.rlike(LICENSE_FILE)).withColumn("folder", F.element_at(_folders(F.col("path")), -1))
    above = above.groupBy("folder").agg(F.min(F.struct("path", "license", "score")).alias("rule"))
    paths = named.select("path").distinct()
    inherited = (paths.select("path", F.posexplode(_folders(F.col("path"))).alias("depth", "folder"))
                 .join(above, "folder").groupBy("path").agg(F.max_by("rule", "depth").alias("rule")))
    return (paths.join(own, "path", "left").join(inherited, "path", "left")
            .select("path", F.coalesce("license", "rule.license").alias("license"),
                    F.coalesce("score", "rule.score").alias("score"),
                    F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("rule.path")).alias("found_in")))
