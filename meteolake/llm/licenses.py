"""Finds known licence texts by the digest of their canonical form.

Whole texts, paragraphs and lines are brought to a canonical form (case,
punctuation, copyright lines and equivalent spellings no longer matter) and
hash-joined with the digests of known licences. A match therefore means the
entire licence text or notice, not a mention of its name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.license_texts import COMPLETE_LICENSES

# Notices by which files name their licence, and paragraphs that only it has.
LICENSE_NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "MIT",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
    ),
)
KNOWN_LICENSES = LICENSE_NOTICES + tuple(
    (license_id, f"{title}\n{body}") for license_id, titles, body in COMPLETE_LICENSES for title in ("", *titles)
)

# Spellings that licence texts use interchangeably, on lower-cased words.
EQUIVALENT_SPELLINGS = (
    ("licen[cs]e", "license"),
    ("licen[cs]ed", "licensed"),
    ("sub[ -]licen[cs]e", "sublicense"),
    ("v(?:ersion|er)?[. ]*(?=[0-9])", "version "),
    ("non[ -]commercial", "noncommercial"),
    ("organisation", "organization"),
    ("https", "http"),
)


# Every known text holds one of these, in any spelling that counts as equal, so
# parts without them are passed over before the costlier canonical form.
MARKERS = ("licen", "permission", "copying", "redistribution")


COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\n]*(?:(?:copyright(?!\s+(?:notice|holder|owner))|\(c\)|©)[^\n]*|all rights reserved[^\p{L}\n]*)$"
)


def may_match(text: Column) -> Column:
    """False only for texts that no known licence can equal."""
    lowered = F.lower(text)
    found = F.lit(False)
    for marker in MARKERS:
        found = found | F.contains(lowered, F.lit(marker))
    return found


def canonical(text: Column) -> Column:
    """Lower case, no copyright lines or list marks, one spelling, words joined by a space.

    A line of running text that starts with "copyright notice" or "copyright
    holders" isn't a copyright line.
    """
    text = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, " ")
    text = F.regexp_replace(text, r"(?m)^[\x20\t]*[0-9]{1,2}[.)][\x20\t]+", " ")
    for spelling, standard in EQUIVALENT_SPELLINGS:
        text = F.regexp_replace(text, rf"(?<![\p{{L}}\p{{N}}]){spelling}" + ("" if "?=" in spelling else r"(?![\p{L}\p{N}])"), standard)
    return F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))


def known_digests(spark: SparkSession, known: tuple[tuple[str, str], ...] = KNOWN_LICENSES) -> DataFrame:
    """One row per known text: digest, license_id."""
    table = spark.createDataFrame(list(known), "license_id string, license_text string")
    return table.select(F.sha2(canonical(F.col("license_text")), 256).alias("digest"), "license_id").dropDuplicates(["digest"])


def scan_licenses(documents: DataFrame, known: tuple[tuple[str, str], ...] = KNOWN_LICENSES) -> DataFrame:
    """One row per licence text found: doc_id, license_id, part, part_no.

    ``part`` says whether the entire text, a paragraph or a line matched, and
    ``part_no`` which one, from 0. A text of one paragraph is reported as
    ``text`` only, a paragraph of one line as ``paragraph`` only. NULL and
    blank texts match nothing; repeated rows are reported each.

    Each text of ``known`` must hold one of ``MARKERS``. Only the known digests
    are broadcast, a table as long as ``known``.
    """
    if missing := [body for _, body in known if not any(m in body.lower() for m in MARKERS)]:
        raise ValueError(f"known texts without any of {MARKERS}: {missing}")
    text = F.col("text")
    lines = F.split(text, "\n")
    paragraphs = F.split(text, r"\n[\x20\t\r]*\n")
    several = lambda parts, kind: F.when(
        F.size(parts) > 1, F.transform(parts, lambda p, i: F.struct(F.lit(kind).alias("part"), i.alias("part_no"), p.alias("body")))
    ).otherwise(F.array().cast("array<struct<part:string,part_no:int,body:string>>"))
    whole = F.array(F.struct(F.lit("text").alias("part"), F.lit(0).alias("part_no"), text.alias("body")))
    parts = documents.where(may_match(text)).select("doc_id", F.explode(F.concat(whole, several(paragraphs, "paragraph"), several(lines, "line"))).alias("p"))
    digests = known_digests(documents.sparkSession, known)
    return (
        parts.select("doc_id", "p.*")
        .where(may_match(F.col("body")))
        .withColumn("digest", F.sha2(canonical(F.col("body")), 256))
        .join(F.broadcast(digests), "digest")
        .select("doc_id", "license_id", "part", "part_no")
    )
