"""Which licence each file is under, from its own statement or its folder's.

Passages that speak of a licence are compared with templates by the cosine of
the TF-IDF vectors of their word pairs; a file has the licence of its best
passage.  Passages are the paragraphs, so that a header counts as one however
it is wrapped, and runs of one, two and four lines, for short statements amid
other text; a licence file is also compared whole.  Files without a licence
also get that of the nearest folder above them whose licence file names one,
in a column of its own.

Licence files are those whose name begins with LICENSE, LICENCE or COPYING.
If a folder has several, the closest match counts, then the first path.  Null
or empty texts say nothing; a null path has no folders.  Repeated rows are
judged alike and all returned.  Other columns are not read.  Everything runs
as DataFrame operations.
"""

from __future__ import annotations

from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanscope.llm.storage import stored

_GPL = (
    "This program is free software licensed under the GNU General Public License, version {0}",
    "This work is licensed under the GNU General Public License, version {0}",
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation; either version {0} of the License, or (at your option) any "
    "later version.",
    "under the terms of the GNU GPL v{0}",
    "Identifier: GPL-{0}.0",
)
#: What the statements, headers and titles of common licences say.  Tags ("SPDX-License-Identifier: MIT") stand
#: without the words that all of them begin with, so that the tag of another licence resembles none.
STATEMENTS = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "Apache License 2.0",
        "Identifier: Apache-2.0",
    ),
    "MIT": (
        "Released under the MIT License. Permission is hereby granted, free of charge",
        "Released under the MIT License",
        "MIT License",
        "Identifier: MIT",
    ),
    "GPL-3.0": (*(s.format(3) for s in _GPL), "GNU General Public License Version 3, 29 June 2007"),
    "GPL-2.0": (*(s.format(2) for s in _GPL), "GNU General Public License Version 2, June 1991"),
    "BSD-3-Clause": (
        "Redistribution and use in source and binary forms are permitted under the BSD License",
        "Licensed under the BSD 3-Clause License",
        "Identifier: BSD-3-Clause",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Mozilla Public License, version 2.0",
        "Identifier: MPL-2.0",
    ),
    "CC-BY-4.0": (
        "This work is licensed under a Creative Commons Attribution license, CC BY 4.0",
        "Creative Commons Attribution 4.0 International Public License",
        "Licensed under CC BY 4.0",
        "Identifier: CC-BY-4.0",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under a Creative Commons Attribution-NonCommercial license, CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International Public License",
        "Licensed under CC BY-NC 4.0",
        "Identifier: CC-BY-NC-4.0",
    ),
}
#: Licences whose full text is in the folder licences.
FULL_TEXTS = ("Apache-2.0", "MIT", "GPL-3.0", "GPL-2.0", "BSD-3-Clause", "MPL-2.0")
LEAST_COSINE = 0.4
SPEAKS_OF_LICENCE = r"(?i)licen[cs]e|redistribut|permission is hereby|\bgpl\b"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying)[^/]*$"
BETWEEN_PARAGRAPHS = r"\n[^\p{L}\p{N}]*\n"


def templates() -> list[tuple[str, str]]:
    """Licence and text of every template."""
    full = [(k, (package_files(__package__) / "licences" / f"{k}.txt").read_text("utf-8")) for k in FULL_TEXTS]
    # A permission text often stands without its title and copyright line.
    mit = dict(full)["MIT"].split("\n\n")[2]
    return [(k, text) for k, texts in STATEMENTS.items() for text in texts] + full + [("MIT", mit)]


def passages(text: Column, path: Column) -> Column:
    """The distinct passages that speak of a licence, and a licence file's whole text, as words in lower case."""

    def speaking(found: Column) -> Column:
        return F.filter(found, lambda passage: passage.rlike(SPEAKS_OF_LICENCE))

    def runs(lines: Column) -> Column:
        lengths = F.array(*map(F.lit, (1, 2, 4)))
        at = F.transform(lines, lambda _, i: F.transform(lengths, lambda n: F.array_join(F.slice(lines, i + 1, n), "\n")))
        return speaking(F.flatten(at))

    paragraphs = speaking(F.split(text, BETWEEN_PARAGRAPHS))
    whole = F.when(path.rlike(LICENCE_FILE), F.array(text)).otherwise(F.array().cast("array<string>"))
    lines = F.transform(paragraphs, lambda paragraph: F.split(paragraph, "\n"))
    found = F.concat(whole, paragraphs, F.flatten(F.transform(lines, runs)))
    return F.array_distinct(F.transform(F.array_distinct(found), words))


def words(text: Column) -> Column:
    return F.array_join(F.regexp_extract_all(F.lower(text), F.lit(r"([a-z]+|[0-9]+)"), 1), " ")


def terms(passage: Column) -> Column:
    """The pairs of adjacent words; single words would make any long prose look like a licence."""
    pairs = F.transform(
        F.array(F.split(passage, " ")),
        lambda w: F.zip_with(w, F.slice(w, 2, F.size(w)), lambda a, b: F.concat(a, F.lit(" "), b)),
    )
    return F.array_compact(pairs[0])


def weighted(passages: DataFrame, idf: DataFrame) -> DataFrame:
    """passage, term and TF-IDF weight; `passages` holds passage and terms."""
    counts = passages.select("passage", F.explode("terms").alias("term")).groupBy("passage", "term")
    weights = counts.agg(F.count("*").alias("tf")).join(idf, "term")
    return weights.select("passage", "term", (F.col("tf") * F.col("idf")).alias("weight"))


def norms(weights: DataFrame) -> DataFrame:
    return weights.groupBy("passage").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))


def passage_licences(files: DataFrame) -> DataFrame:
    """Every distinct passage of `files`, by its digest, with its best template: passage, license, cosine.

    A term's weight falls with the number of passages that have it.
    """
    spark = files.sparkSession
    found = files.select(F.explode("passages").alias("words")).groupBy(F.unhex(F.md5("words")).alias("passage"))
    found = found.agg(F.count("*").alias("files"), F.first("words").alias("words"))
    found = stored(found.select("passage", "files", terms(F.col("words")).alias("terms")), "licence-passages")
    known = [(license, i, text) for i, (license, text) in enumerate(templates())]
    known_terms = spark.createDataFrame(known, "license string, number int, text string").select(
        F.struct("license", "number").alias("passage"), terms(words(F.col("text"))).alias("terms")
    )
    total = found.agg(F.coalesce(F.sum("files"), F.lit(0))).first()[0] + len(known)
    seen = found.select("files", "terms").unionByName(known_terms.select(F.lit(1).cast("long").alias("files"), "terms"))
    idf = seen.select("files", F.explode(F.array_distinct("terms")).alias("term")).groupBy("term").agg(
        F.log(1 + total / F.sum("files")).alias("idf")
    )
    idf = stored(idf, "term-weights")
    of_template = weighted(known_terms, idf)
    of_template = of_template.join(norms(of_template), "passage").select(
        F.col("passage").alias("template"), "term", (F.col("weight") / F.col("norm")).alias("other")
    )
    weights = weighted(found, idf)
    cosine = (
        weights.join(F.broadcast(of_template), "term")
        .groupBy("passage", "template")
        .agg(F.sum(F.col("weight") * F.col("other")).alias("product"))
        .join(norms(weights), "passage")
        .withColumn("cosine", F.round(F.col("product") / F.col("norm"), 9))
        .where(F.col("cosine") >= LEAST_COSINE)
        .select("passage", "template.license", "cosine")
    )
    best = F.max_by(F.struct("license", "cosine"), F.struct("cosine", "license"))
    return cosine.groupBy("passage").agg(best.alias("best")).select("passage", "best.*")


def scan_licences(files: DataFrame) -> DataFrame:
    """Per file: doc_id, path, its own license and cosine, folder_license and inherited_from, the folder that has it.

    The last two are null for files that state a licence themselves.
    """
    text, path = F.col("text"), F.col("path")
    found = F.when(text.rlike(SPEAKS_OF_LICENCE) | path.rlike(LICENCE_FILE), passages(text, path))
    files = stored(files.select("doc_id", "path", found.alias("passages")), "licence-files")
    licences = stored(passage_licences(files), "passage-licences")
    own = (
        files.select("doc_id", "path", F.explode(F.transform("passages", lambda p: F.unhex(F.md5(p)))).alias("passage"))
        .join(licences, "passage")
        .groupBy("doc_id", "path")
        .agg(F.max_by(F.struct("license", "cosine"), F.struct("cosine", "license")).alias("own"))
    )
    own = stored(own, "own-licences")
    folder = folder_of(F.col("path"))

    best = F.min_by("own.license", F.struct(-F.col("own.cosine"), "path"))
    stated = own.where(F.col("path").rlike(LICENCE_FILE)).groupBy(folder.alias("above")).agg(best.alias("license"))
    # A folder a/b/ looks in a/b/, then a/, then the top.
    parts = F.split("folder", "/")
    above = F.transform(
        F.sequence(F.lit(0), F.size(parts) - 1),
        lambda n: F.when(n == 0, "").otherwise(F.concat(F.array_join(F.slice(parts, F.lit(1), n), "/"), F.lit("/"))),
    )
    folders = files.where("path is not null").select(folder.alias("folder")).distinct()
    inherited = (
        folders.select("folder", F.explode(above).alias("above"))
        .join(stated, "above")
        .groupBy("folder")
        .agg(F.max_by(F.struct("above", "license"), F.length("above")).alias("inherited"))
    )
    inherited = stored(inherited, "folder-licences")  # so that its size is known before the join
    same = [files[c].eqNullSafe(own[c]) for c in ("doc_id", "path")]
    return (
        files.join(own, same[0] & same[1], "left")
        .select(files["doc_id"], files["path"], "own", folder_of(files["path"]).alias("folder"))
        .join(inherited, "folder", "left")
        .select(
            "doc_id",
            "path",
            "own.license",
            "own.cosine",
            F.when(F.col("own").isNull(), F.col("inherited.license")).alias("folder_license"),
            F.when(F.col("own").isNull(), F.col("inherited.above")).alias("inherited_from"),
        )
    )


def folder_of(path: Column) -> Column:
    return F.regexp_replace(path, "[^/]*$", "")
