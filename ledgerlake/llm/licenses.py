"""Find known licence notices in documents.

Documents and notices are cut into overlapping windows of four five-word shingles.  A
window's MinHash signature has two bands of two values each: the least and the greatest
shingle hash in one order, and the same in a second, independent order.  Windows that
agree in a band retrieve the notice, and an exact comparison of shingles around the
window confirms it.

Equal windows agree in both bands with certainty; windows with three of four shingles in
common (three of five in all) agree in one of them with a probability of about a half.
Notices of six shingles or more with at least 80 per cent of them in place always leave
an equal window: every gap inside a notice costs four shingles or more, so some stretch
of five stays whole, and one of its windows begins at an even place, where documents are
looked at.  Shorter notices are met by windows of one shingle, whose MinHash is the
shingle itself.

All steps are column expressions and one broadcast join with the notices, whose number
is a parameter and doesn't grow with the documents.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored
from ledgerlake.llm.words import gram_hashes, word_hashes, words

SHINGLE = 5
SHORT = 5  # notices with more shingles than this are met by windows of four


def _header(work: str, name: str, version: str) -> str:
    """The file header that the GNU licences recommend."""
    return (f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published "
            f"by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")


# Usual notices, file headers and openings of the texts by SPDX licence identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Apache License Version 2.0, January 2004"],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies"],
    "GPL-3.0-only": ["This work is licensed under the GNU General Public License, version 3.",
                     "under the terms of the GNU General Public License version 3 as published by the Free Software Foundation",
                     "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "GPL-3.0-or-later": [_header("program", "General Public License", "3")],
    "GPL-2.0-only": ["This work is licensed under the GNU General Public License, version 2.",
                     "under the terms of the GNU General Public License version 2 as published by the Free Software Foundation",
                     "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"],
    "GPL-2.0-or-later": [_header("program", "General Public License", "2")],
    "LGPL-3.0-only": ["This work is licensed under the GNU Lesser General Public License, version 3.",
                      "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "LGPL-3.0-or-later": [_header("library", "Lesser General Public License", "3"), _header("program", "Lesser General Public License", "3")],
    "LGPL-2.1-only": ["GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"],
    "LGPL-2.1-or-later": [_header("library", "Lesser General Public License", "2.1")],
    "AGPL-3.0-only": ["This work is licensed under the GNU Affero General Public License, version 3.",
                      "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"],
    "AGPL-3.0-or-later": [_header("program", "Affero General Public License", "3")],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Mozilla Public License Version 2.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "CC0-1.0": ["has waived all copyright and related or neighboring rights to this work",
                "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
}


def _band(order: str) -> str:
    """Key of the window at ``i`` in a band: the least and greatest of four shingles in an order."""
    members = ", ".join(order.format(f"get(g, i + {j})") for j in range(4))
    return f"xxhash64(least({members}), greatest({members}))"


# The second order goes by the lower half of the hashes, which says nothing about the first.
BANDS = _band("{}"), _band("shiftleft({}, 32)")


def _shingles(array: str) -> str:
    members = ", ".join(f"get({array}, i + {j})" for j in range(SHINGLE))
    return (f"if(size({array}) >= {SHINGLE}, transform(sequence(0, size({array}) - {SHINGLE}), "
            f"i -> concat_ws(' ', {members})), cast(array() as array<string>))")


def find_licenses(docs: DataFrame, notices: Mapping[str, list[str]] = NOTICES, containment: float = 0.8) -> DataFrame:
    """Licence notices that documents hold.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns a row
    for each document and licence found: ``doc_id``, ``license``, ``containment`` (the
    largest share of a notice's five-word shingles found together), ``first_word``
    (where, counted from 0) and ``row`` (a hash of doc_id and text).  Of similar notices
    found in the same words, the closest counts, or all that are equally close.
    Documents without a notice, and null or shorter texts, give no row.  Repeated rows
    give one.
    Notices need five words at least.
    """
    listed = docs.sparkSession.createDataFrame(
        [(name, text) for name, texts in notices.items() for text in texts], "license string, text string")
    known = listed.select("license", words("text").alias("notice")).withColumn("h", word_hashes("notice")).withColumn("g", gram_hashes("h", SHINGLE))
    keys = f"if(size(g) > {SHORT}, flatten(transform(sequence(0, size(g) - 4), i -> array({', '.join(BANDS)}))), g)"
    known = stored(known.where("size(g) > 0").select(
        "license", F.size("notice").alias("n"), F.array_distinct(F.expr(_shingles("notice"))).alias("wanted"),
        F.explode(F.array_distinct(F.expr(keys))).alias("key")).coalesce(1), "notices")
    listed_keys = known.select("key", "n").collect()  # as many as the notices have words
    if not listed_keys:
        return docs.sparkSession.createDataFrame([], "doc_id long, license string, containment double, first_word int, row long")
    wanted_keys = f"in ({', '.join(f'{r.key}L' for r in listed_keys)})"
    reach = max(r.n for r in listed_keys)

    texts = docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", words("text").alias("words"))
    hashed = texts.withColumn("h", word_hashes("words")).withColumn("g", gram_hashes("h", SHINGLE))
    # Only windows that meet a notice leave their text, each with the words around it.
    meets = f"get(g, i) {wanted_keys} or (i % 2 = 0 and ({' or '.join(f'{band} {wanted_keys}' for band in BANDS)}))"
    places = hashed.withColumn("places", F.expr(f"if(size(g) > 0, filter(sequence(0, size(g) - 1), i -> {meets}), cast(array() as array<int>))"))
    windows = F.expr(f"transform(places, i -> struct(i as at, greatest(i - {reach}, 0) as origin, array(get(g, i), {', '.join(BANDS)}) as keys, "
                     f"slice(words, greatest(i - {reach}, 0) + 1, {2 * reach + SHINGLE + 1}) as nearby))")
    # Outer, and filtered afterwards: Catalyst would move a filter on the array below
    # its own steps and evaluate them once more.
    found = places.select("row", "doc_id", F.explode_outer(windows).alias("w")).where("w is not null").select(
        "row", "doc_id", "w.at", "w.origin", "w.nearby", F.explode("w.keys").alias("key"))
    begin = F.greatest(F.col("at") - F.col("n"), F.lit(0))
    near = found.join(F.broadcast(known), "key").select(
        "row", "doc_id", "at", "license", "wanted", begin.alias("begin"),
        F.slice("nearby", begin - F.col("origin") + 1, 2 * F.col("n") + SHINGLE + 1).alias("around")).distinct()
    there = near.withColumn("there", F.expr(_shingles("around")))
    matched = there.withColumn("matched", F.array_intersect("wanted", "there")).withColumn(
        "containment", F.size("matched") / F.size("wanted")).where(F.col("containment") >= containment)
    # The first stretch that holds all matched shingles: up to where the last of them
    # turns up, and from there back to the nearest place of each.
    ended = matched.withColumn("stop", F.expr("array_max(transform(matched, x -> array_position(there, x)))"))
    back = F.expr("array_max(transform(matched, x -> array_position(reverse(slice(there, 1, int(stop))), x)))")
    placed = ended.select("row", "doc_id", "license", "containment", (F.col("begin") + F.col("stop") - back).alias("first_word"),
                          (F.col("begin") + F.col("stop") + SHINGLE - 2).alias("last_word")).distinct()
    # Similar notices are found in the same words, which count for the closest.
    closest = placed.withColumn("word", F.explode(F.expr("sequence(int(first_word), int(last_word))"))).groupBy("row", "word").agg(
        F.max("containment").alias("top"), F.collect_list(F.struct("doc_id", "license", "containment", "first_word")).alias("found"))
    return closest.select("row", F.expr("inline(filter(found, x -> x.containment = top))")).groupBy("row", "license").agg(
        F.min("doc_id").alias("doc_id"), F.max("containment").alias("containment"), F.min("first_word").alias("first_word")).select(
        "doc_id", "license", "containment", "first_word", "row")
