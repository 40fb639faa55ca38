"""Licences of files: text similarity to known notices, then inheritance from directories.

Passages that speak of licensing are compared with common notices and whole licence texts by the
cosine of their TF-IDF vectors. SPDX tags are taken as they stand. A file without a licence of its
own takes that of the nearest directory above it that has a licence file.
"""

from __future__ import annotations

from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame, functions as F

from courtside.llm.columns import saved

# Common notices by SPDX identifier: statements as found in file headers, and the opening
# sentences of the licence texts themselves.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
)
APACHE_HEADER = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
    "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
)
GNU_HEADER = (
    "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} License as "
    "published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
)
HEADERS = (
    ("Apache-2.0", APACHE_HEADER),
    ("GPL-2.0", GNU_HEADER.format("program", "General Public", "2")),
    ("GPL-3.0", GNU_HEADER.format("program", "General Public", "3")),
    ("LGPL-2.1", GNU_HEADER.format("library", "Lesser General Public", "2.1")),
    ("LGPL-3.0", GNU_HEADER.format("library", "Lesser General Public", "3")),
)
# Licences whose whole text is in the folder ``licence_texts``.
WHOLE_TEXTS = ("Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0")
MENTIONS = r"(?i)licen[cs]|spdx|permission is hereby|redistribution and use|subject to the terms"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([._-].*)?$"
TERM = r"[a-z0-9]+(?:\.[0-9]+)*"
# Adjoining lines end at a line without letters and digits, such as an empty comment line.
BLOCK_END = r"\n[^\p{L}\p{N}\n]*+\n"
# Adjoining comment lines, also if code follows at once.
COMMENT_BLOCK = r"(?m)(?:^[\x20\t]*+[#/*;%!-]++[^\p{L}\p{N}\n]*+[\p{L}\p{N}][^\n]*+\n?+)++"
SPDX_TAG = r"(?i:SPDX-License-Identifier):[\x20\t]*\(?([A-Za-z0-9.+-]*[A-Za-z0-9+](?: (?:AND|OR|WITH) [A-Za-z0-9.+-]*[A-Za-z0-9+])*)"


def terms(text: Column) -> Column:
    """Lower-cased words and version numbers."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0))


def templates() -> list[tuple[str, str]]:
    """Licence and text of every notice, header and whole licence text that passages are compared with."""
    folder = package_files("courtside.llm") / "licence_texts"
    return [*TEMPLATES, *HEADERS, *((name, (folder / f"{name}.txt").read_text("utf-8")) for name in WHOLE_TEXTS)]


def is_licence_file(path: Column) -> Column:
    return F.regexp_like(F.element_at(F.split(path, "/"), -1), F.lit(LICENCE_FILE))


def licence_passages(files: DataFrame) -> DataFrame:
    """``path`` and ``passage``: every line, every block of adjoining lines and every whole licence
    file that speaks of licensing, wherever in the text it stands."""
    text = F.col("text")
    whole = F.when(is_licence_file(F.col("path")), F.array(text)).otherwise(F.array().cast("array<string>"))
    parts = F.concat(F.split(text, r"\n"), F.split(text, BLOCK_END), F.regexp_extract_all(text, F.lit(COMMENT_BLOCK), F.lit(0)), whole)
    speaking = F.filter(parts, lambda p: F.regexp_like(p, F.lit(MENTIONS)))
    return files.where(F.regexp_like(text, F.lit(MENTIONS))).select("path", F.explode(F.array_distinct(speaking)).alias("passage"))


def _template_weights(known: list[tuple[str, str]], idf: DataFrame, rare: Column) -> DataFrame:
    """The weight of each template term in every template (``weights``, unit vectors)."""
    rows = idf.sparkSession.createDataFrame([(k, text) for k, (_, text) in enumerate(known)], "k int, text string")
    counts = rows.select("k", F.explode(terms(F.col("text"))).alias("term")).groupBy("k", "term").agg(F.count("*").alias("tf"))
    weighted = counts.join(idf, "term", "left").select("k", "term", (F.col("tf") * F.coalesce("idf", rare)).alias("w"))
    norms = weighted.groupBy("k").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("norm"))
    unit = weighted.join(norms, "k").select("k", "term", (F.col("w") / F.col("norm")).alias("w"))
    each = [F.coalesce(F.sum(F.when(F.col("k") == k, F.col("w"))), F.lit(0.0)) for k in range(len(known))]
    return unit.groupBy("term").agg(F.array(*each).alias("weights"))


def passage_licences(files: DataFrame, threshold: float = 0.75) -> DataFrame:
    """The best licence that each file's own text names: ``path``, ``licence``, ``similarity``.

    Files whose passages are all below ``threshold`` do not appear. An SPDX tag has similarity 1;
    "only" and "or later" are left out of its identifier.
    """
    passages = licence_passages(files).select(F.monotonically_increasing_id().alias("id"), "path", "passage")
    tag = F.regexp_replace(F.regexp_extract("passage", SPDX_TAG, 1), r"(GPL-[0-9.]+)(?:-only|-or-later|\+)", "$1")
    passages = saved(passages.select("id", "path", tag.alias("tag"), terms(F.col("passage")).alias("terms")), "licence-passages")
    counts = passages.where("tag = ''").select("id", F.explode("terms").alias("term")).groupBy("id", "term").agg(F.count("*").alias("tf"))
    counts = saved(counts, "licence-terms")
    n = F.lit(float(passages.count() + 1))
    idf = counts.groupBy("term").agg((F.log(n / (F.count("*") + 1)) + 1).alias("idf"))
    known = templates()
    weights = _template_weights(known, idf, F.log(n) + 1)
    # Every term counts by how common it is in all passages, whether a template has it or not.
    weighted = counts.join(idf, "term").join(F.broadcast(weights), "term", "left")
    w = F.col("tf") * F.col("idf")
    dots = [F.coalesce(F.sum(w * F.col("weights")[k]), F.lit(0.0)) for k in range(len(known))]
    scored = weighted.groupBy("id").agg(F.sqrt(F.sum(w * w)).alias("norm"), F.array(*dots).alias("dots"))
    names = F.array(*[F.lit(name) for name, _ in known])
    best = F.array_max(F.zip_with("dots", names, lambda d, name: F.struct((d / F.col("norm")).alias("similarity"), name.alias("licence"))))
    best = scored.select("id", best.alias("best")).where(F.col("best.similarity") >= threshold)
    named = passages.select("id", "path").join(best, "id").select("path", "best")
    tagged = passages.where("tag <> ''").select("path", F.struct(F.lit(1.0).alias("similarity"), F.col("tag").alias("licence")).alias("best"))
    return named.unionByName(tagged).groupBy("path").agg(F.max("best").alias("best")).select("path", "best.licence", "best.similarity")


def directory(path: Column) -> Column:
    """The directory of a path; files at the top are in the empty one."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def file_licences(files: DataFrame) -> DataFrame:
    """The licence of every file of ``files`` (``path``, ``text``).

    ``licence`` (NULL: none found), ``similarity`` of the file's own notice, and
    ``inherited_from``: the directory whose licence file decided, if the file has no notice.
    Of several licences in one directory the most similar one counts, then the last by name.
    Repeated paths each get a row.
    """
    own = saved(passage_licences(files), "own-licences")
    granted = own.where(is_licence_file(F.col("path"))).groupBy(directory(F.col("path")).alias("above")).agg(F.max(F.struct("similarity", "licence")).alias("grant"))
    # Directories, not files, look for their ancestors: a directory of many files asks once.
    paths = files.select("path")
    folders = paths.select(directory(F.col("path")).alias("folder")).distinct()
    steps = F.split("folder", "/")
    up = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(steps, F.lit(1), n), "/").alias("above")))
    ancestors = folders.select("folder", F.explode(up).alias("a")).select("folder", "a.depth", "a.above")
    nearest = ancestors.join(granted, "above").groupBy("folder").agg(F.max(F.struct("depth", "above", "grant.licence")).alias("near"))
    named = paths.join(own, "path", "left").withColumn("folder", directory(F.col("path")))
    found = named.join(nearest, "folder", "left")
    return found.select(
        "path",
        F.coalesce("licence", "near.licence").alias("licence"),
        "similarity",
        F.when(F.col("licence").isNull(), F.col("near.above")).alias("inherited_from"),
    )
