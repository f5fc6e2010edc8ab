"""Finds licence notices in texts, as Spark expressions only.

A notice is a set of five-word shingles.  Short windows of successive shingles
slide over the text and over every notice, and each window is reduced to its
smallest hash under several hash functions, one band each.  A text that shares
a band with a notice is compared with it exactly: the share of the notice's
shingles that the text contains decides.

A notice of which at least 80 % of the shingles are in a text in one piece has
a window there whole, and equal windows agree in every band, so the bands find
it for certain; several bands also find windows that differ in a shingle.

A notice under five words is one shingle of its own length.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, functions as F

SHINGLE = 5
WINDOW = 4
#: One hash function per band: the order of hashes after exclusive-or with the number.
BANDS = (0x0000000000000000, 0x5A3C96E17D2B48F1, 0x2F81D36B9C047EA5)

#: Short notices by which texts name their licence, and openings of full licence texts.
NOTICES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",
                   "You may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    "MIT": ("Released under the MIT License.",
            "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",),
    "BSD-3-Clause": ("may be used to endorse or promote products derived from this software without specific prior written permission",),
    "ISC": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",),
    "LGPL-2.1": ("it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License",),
    "AGPL-3.0": ("it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License",),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
    "CC0-1.0": ("To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.",
                "it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2.",
                "it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "All-Rights-Reserved": ("All rights reserved.",),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
}

#: Families, named where a text holds only what their members share, with the members that add a clause.
FAMILIES = {"BSD": "BSD-3-Clause"}


def _shingled(texts: DataFrame, short: Sequence[int], *keep: str) -> DataFrame:
    """The columns ``keep`` with ``_shingles``, the hashes of the text's shingles in order, without case and punctuation.

    ``_short`` has those of the lengths ``short``, one length after another.
    """
    words = F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+"), lambda word: word != "")
    hashed = texts.select(*keep, F.transform(words, lambda word: F.xxhash64(word)).alias("_words"))
    none = F.array().cast("array<bigint>")

    def shingles(length: int) -> Column:
        whole = F.transform(F.sequence(F.lit(0), F.size("_words") - length), lambda at: F.xxhash64(*[F.get("_words", at + i) for i in range(length)]))
        return F.when(F.size("_words") >= length, whole).otherwise(none)

    return hashed.select(*keep, shingles(SHINGLE).alias("_shingles"), F.concat(none, *map(shingles, short)).alias("_short"))


def _bands() -> Column:
    """The smallest shingle hash of each window in each band; where there is no whole window, the shingles themselves."""
    def smallest(at: Column, number: int) -> Column:
        return F.least(*[F.get("_shingles", at + i).bitwiseXOR(F.lit(number)) for i in range(WINDOW)]).bitwiseXOR(F.lit(number))

    starts = F.sequence(F.lit(0), F.size("_shingles") - WINDOW)
    return F.when(F.size("_shingles") >= WINDOW, F.concat(*[F.transform(starts, lambda at, n=number: smallest(at, n)) for number in BANDS])
                  ).otherwise(F.col("_shingles"))


def _without(found: Column, when: Column, name: str) -> Column:
    return F.filter(found, lambda x: (x["license"] != name) | ~when)


def find_licenses(docs: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES, containment: float = 0.8) -> DataFrame:
    """``(doc_id, license, contained)`` for each licence of which ``docs(doc_id, text)`` hold a notice.

    ``contained`` is the largest share of a notice's shingles found in the
    text.  NULL and empty texts hold none; repeated rows each give their own
    result.  Notices travel in the plan, so they are meant to be dozens, not
    thousands.
    """
    spark = docs.sparkSession
    texts = spark.createDataFrame([(name, text) for name, some in notices.items() for text in some], "license string, text string")
    lengths = range(1, SHINGLE)
    # The last short shingle of a notice under five words is the whole notice.
    own_length = F.when(F.size("_shingles") > 0, F.col("_shingles")).otherwise(F.slice("_short", -1, 1))
    tiny = F.when(F.size("_shingles") == 0, F.floor(F.sqrt(2 * F.size("_short")))).otherwise(0).cast("int")
    known = _shingled(texts, lengths, "license").where("size(_short) > 0").select("license", own_length.alias("_shingles"), tiny.alias("_tiny")).withColumn(
        "_bands", _bands()).collect()

    def where(row: Row) -> str:
        """The column of a text in which a notice is looked up."""
        return "_short" if row["_tiny"] else "_shingles" if len(row["_shingles"]) < WINDOW else "_bands"

    values = {column: sorted({value for row in known if where(row) == column for value in row["_bands"]}) for column in ("_short", "_shingles", "_bands")}
    banded = _shingled(docs, sorted({row["_tiny"] for row in known} - {0}), "doc_id").select("doc_id", "_shingles", "_short", _bands().alias("_bands"))

    def meets(column: str, values: list[int]) -> Column:
        return F.arrays_overlap(F.col(column), F.lit(values)) if values else F.lit(False)

    def rivals(row: Row) -> list[str]:
        mine = set(row["_shingles"])
        return sorted({other["license"] for other in known if other["license"] != row["license"]
                       and len(mine & set(other["_shingles"])) >= containment * len(mine)})

    # Not a filter: Spark would move it below the columns it reads and work these out again for every shingle.
    retrieved = reduce(or_, (meets(column, some) for column, some in values.items()))
    compared = F.array(*[F.struct(
        F.lit(row["license"]).alias("license"), F.array(*map(F.lit, rivals(row))).cast("array<string>").alias("rivals"),
        F.when(meets(where(row), row["_bands"]),
               F.size(F.array_intersect(F.lit(row["_shingles"]), F.col("_short" if row["_tiny"] else "_shingles"))) / len(set(row["_shingles"]))).alias("contained"))
        for row in known])
    # Of two notices that differ in a version only, the better match counts.
    own = F.filter("_found", lambda x: ~F.exists("_found", lambda y: F.array_contains(x["rivals"], y["license"]) & (y["contained"] > x["contained"])))
    # Equal licences of a text stay together, as its notices come from one row.
    best = F.transform(F.array_distinct(F.transform("_found", lambda x: x["license"])), lambda name: F.struct(
        name.alias("license"), F.array_max(F.transform(F.filter("_found", lambda x: x["license"] == name), lambda x: x["contained"])).alias("contained")))
    names = F.transform("_found", lambda x: x["license"])
    for family, member in FAMILIES.items():
        best = _without(best, F.array_contains(names, member), family)
    found = banded.select("doc_id", F.when(retrieved, F.filter(compared, lambda x: x["contained"] >= containment)).alias("_found"))
    return found.select("doc_id", own.alias("_found")).select("doc_id", F.inline_outer(best)).where("license IS NOT NULL")
