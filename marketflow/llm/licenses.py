"""Finding license notices inside texts with MinHash bands over text windows.

Texts are cut into overlapping windows as long as a notice.  A window and a
notice that share most of their five-word shingles have an equal minimum under
at least one of several hash functions with near certainty, and only such
windows are compared with the notice itself.  A match must contain at least
80 % of the notice's shingles.

Everything is built from Spark's own functions.  A window can only share a
minimum with a notice when it holds the very shingle that is the notice's
minimum, so texts without any of those few shingles are passed over before
windows are cut.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketflow.functions import computed_once

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: Greatest chance that no band of a matching window agrees with the notice.
MISS_CHANCE = 1e-4

#: Common license notices, as they stand in texts.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "MIT-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
                      "software and associated documentation files",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted",
    "GPL": "modify it under the terms of the GNU General Public License as published by the Free Software "
           "Foundation",
    "GPL-2.0": "GNU General Public License, version 2",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL": "under the terms of the GNU Lesser General Public License",
    "AGPL": "under the terms of the GNU Affero General Public License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "EPL": "the terms of the Eclipse Public License",
    "BSL-1.0": "the Boost Software License, Version 1.0",
    "Zlib": "This software is provided 'as-is', without any express or implied warranty. In no event will the "
            "authors be held liable for any damages arising from the use of this software.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "CC0-1.0": "CC0 1.0 Universal Public Domain Dedication",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
                    "License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-ND-4.0": "Licensed under CC BY-ND 4.0",
    "CC-BY-NC-SA-4.0": "Licensed under CC BY-NC-SA 4.0",
    "CC-BY-NC-ND-4.0": "Licensed under CC BY-NC-ND 4.0",
    "CC-BY-3.0": "Creative Commons Attribution 3.0",
    "CC-BY-SA-3.0": "Creative Commons Attribution-ShareAlike 3.0",
}
#: File headers and short forms of the same licenses.  They are cut so that the words which tell two
#: licenses apart stand in more than a fifth of their shingles.
OTHER_FORMS = {
    "MIT": [
        "Licensed under the MIT License",
        "Distributed under the MIT License",
        "Available under the MIT License",
        "Under the terms of the MIT License",
        "The MIT License (MIT) Copyright",
        "governed by an MIT-style license",
        "SPDX-License-Identifier: MIT",
    ],
    "Apache-2.0": [
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "Apache License Version 2.0, January 2004",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "BSD": [
        "governed by a BSD-style license",
        "Licensed under the BSD License",
        "Released under the BSD License",
        "under the BSD 2-Clause License",
        "under the BSD 3-Clause License",
        "under the 2-Clause BSD License",
        "under the 3-Clause BSD License",
        "SPDX-License-Identifier: BSD-2-Clause",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "ISC": [
        "Licensed under the ISC License",
        "Released under the ISC License",
        "SPDX-License-Identifier: ISC",
    ],
    "GPL-2.0": [
        "GNU General Public License v2",
        "SPDX-License-Identifier: GPL-2.0",
    ],
    "GPL-3.0": [
        "GNU General Public License, version 3",
        "GNU General Public License v3",
        "SPDX-License-Identifier: GPL-3.0",
    ],
    "LGPL": [
        "under the GNU Lesser General Public License",
        "GNU Lesser General Public License, version",
        "under the terms of the GNU Library General Public License",
        "SPDX-License-Identifier: LGPL-2.1",
        "SPDX-License-Identifier: LGPL-3.0",
    ],
    "AGPL": [
        "under the GNU Affero General Public License",
        "GNU Affero General Public License, version",
        "SPDX-License-Identifier: AGPL-3.0",
    ],
    "MPL-2.0": [
        "Mozilla Public License, version 2.0",
        "Mozilla Public License 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "EPL": [
        "under the Eclipse Public License",
        "SPDX-License-Identifier: EPL-2.0",
    ],
    "Zlib": [
        "SPDX-License-Identifier: Zlib",
    ],
    "Unlicense": [
        "SPDX-License-Identifier: Unlicense",
    ],
    "BSL-1.0": [
        "SPDX-License-Identifier: BSL-1.0",
    ],
    "CC0-1.0": [
        "Licensed under CC0 1.0",
        "SPDX-License-Identifier: CC0-1.0",
    ],
    "CC-BY-4.0": [
        "Creative Commons Attribution 4.0",
        "Licensed under CC BY 4.0",
    ],
    "CC-BY-SA-4.0": [
        "Creative Commons Attribution-ShareAlike 4.0",
        "Licensed under CC BY-SA 4.0",
    ],
    "CC-BY-NC-4.0": [
        "Creative Commons Attribution-NonCommercial 4.0",
    ],
    "CC-BY-ND-4.0": [
        "Creative Commons Attribution-NoDerivatives 4.0",
    ],
    "CC-BY-NC-SA-4.0": [
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
    ],
    "CC-BY-NC-ND-4.0": [
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
    ],
    "CC-BY-3.0": [
        "Licensed under CC BY 3.0",
    ],
    "CC-BY-SA-3.0": [
        "Licensed under CC BY-SA 3.0",
    ],
}
#: Characters between words: white space, punctuation and comment marks.
SEPARATORS = r"[\s.,;:!?()\[\]\"'/*#%|<>=~`-]"


def _words(text: Column) -> Column:
    """The words of a text, lower case and without punctuation and comment marks."""
    return F.array_remove(F.split(F.lower(text), f"{SEPARATORS}+"), "")


def _hashed(words: str) -> Column:
    """Hashes of all five-word shingles; fewer words form one shingle."""
    starts = F.sequence(F.lit(1), F.size(words) - (SHINGLE_WORDS - 1))
    return F.when(F.size(words) >= SHINGLE_WORDS,
                  F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, SHINGLE_WORDS)))) \
        .otherwise(F.when(F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<bigint>")))


def band_count(shingles: int, step: int) -> int:
    """Bands that a notice of so many shingles needs, when windows start every ``step`` shingles.

    The nearest window may be shifted by half a step and lack a fifth of the
    notice's shingles, which bounds their Jaccard similarity from below.
    """
    shared = max(CONTAINMENT * shingles - step / 2, 0.5)
    similarity = shared / (2 * shingles - shared)
    return 1 if similarity >= 1 else math.ceil(math.log(MISS_CHANCE) / math.log(1 - similarity))


def all_forms() -> list[tuple[str, str]]:
    """(license, notice) of every known notice, header and short form."""
    return [*NOTICES.items(), *((name, form) for name, forms in OTHER_FORMS.items() for form in forms)]


def notice_table(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """(license, shingles, length, step, minima) of each notice; ``minima`` has a (value, shingle) per band."""
    df = spark.createDataFrame(sorted(notices), "license string, notice string")
    df = computed_once(df, words=_words(F.col("notice")))
    df = df.select("license", F.array_distinct(_hashed("words")).alias("shingles")).where(F.size("words") >= SHINGLE_WORDS)
    df = df.withColumn("length", F.size("shingles")).withColumn("step", F.greatest(F.lit(1), F.floor(F.col("length") / 4)).cast("int"))
    lengths = df.select("length", "step").distinct().collect()  # one row per notice length
    bands = F.create_map(*(F.lit(x) for r in lengths for x in (r["length"], band_count(r["length"], r["step"]))))
    return df.withColumn("bands", bands[F.col("length")]).withColumn("minima", _minima("shingles", "bands"))


def _minima(shingles: str, bands: str) -> Column:
    """The smallest (hash, shingle) under each band's hash function."""
    return F.transform(F.sequence(F.lit(1), bands), lambda b: F.array_min(
        F.transform(shingles, lambda s: F.struct(F.xxhash64(b, s).alias("value"), s.alias("shingle")))))


def _windows(shingles: str, found: str, length: int, step: int, bands: int) -> Column:
    """The overlapping windows of ``length`` shingles that hold a shingle at one of the ``found`` positions.

    Windows start every ``step`` shingles.  Each comes with its surroundings, so that the text itself stays behind.
    """
    steps = F.transform(found, lambda p: F.sequence(
        F.greatest(F.lit(0), F.floor((p - length - 1) / step) + 1), F.floor((p - 1) / step)))
    starts = F.transform(F.array_distinct(F.flatten(steps)), lambda k: (k * step + 1).cast("int"))
    before = lambda i: F.greatest(F.lit(1), i - length)
    return F.transform(starts, lambda i: F.struct(
        i.alias("start"), F.lit(length).alias("length"), F.lit(bands).alias("bands"),
        F.slice(shingles, i, length).alias("window"), before(i).alias("offset"),
        F.slice(shingles, before(i), 3 * length).alias("around")))


def _best_of_each_place(matches: DataFrame) -> DataFrame:
    """``matches`` without those that overlap a match of greater ``share``; a place is a run of overlapping matches."""
    earlier = Window.partitionBy("id", "row").orderBy("first", "last", "license")
    reached = F.max("last").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first") > reached, F.lit(True)).cast("int")
    placed = matches.withColumn("begins", begins).withColumn(
        "place", F.sum("begins").over(earlier.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    best = F.max("share").over(Window.partitionBy("id", "row", "place"))
    return placed.withColumn("best", best).where("share = best")


def _short_notices(texts: DataFrame, notices: list[tuple[str, str]]) -> DataFrame:
    """(id, license, share, start) of notices with fewer than five words, which must stand in a text word for word."""
    patterns = []
    for license, notice in notices:
        words = [re.escape(w) for w in re.split(f"{SEPARATORS}+", notice) if w]
        if 0 < len(words) < SHINGLE_WORDS:
            edge = SEPARATORS.replace("[", "[^", 1)
            patterns.append((license, f"(?i)(?<!{edge})" + f"{SEPARATORS}+".join(words) + f"(?!{edge})"))
    if not patterns:
        return texts.select("id", F.lit("").alias("license"), F.lit(1.0).alias("share"), F.lit(1).alias("start")).where("false")
    found = F.array(*(F.struct(F.lit(name).alias("license"), F.regexp_instr("text", F.lit(p)).alias("at")) for name, p in patterns))
    some = texts.where(F.col("text").rlike("|".join(p for _, p in patterns)))
    places = some.select("id", "text", F.inline(F.filter(found, lambda x: x["at"] > 0)))
    before = F.size(_words(F.substring("text", F.lit(1), F.col("at") - 1)))
    return places.select("id", "license", F.lit(1.0).alias("share"), (before + 1).alias("start"))


def find_notices(texts: DataFrame, notices: dict[str, str] | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, license, containment, first_word) for each notice that a text contains.

    ``containment`` is the share of the notice's shingles found, ``first_word``
    the word position (from 0) of the best window.  Where notices of several
    licenses match the same words, the one with the greatest containment counts.
    Notices of fewer than five words must stand in the text word for word.
    Texts without a notice give no row; neither do null and empty texts.  Rows
    that repeat an id are reported once per notice.  Extra columns are ignored.
    The notices, not the texts, are what is sent to all executors; their number
    is the caller's.
    """
    known = all_forms() if notices is None else list(notices.items())
    table = notice_table(texts.sparkSession, known)
    wanted = [r[0] for r in table.select(F.explode("minima.shingle")).distinct().collect()]  # bands x notices
    sizes = [tuple(r) for r in table.select("length", "step", "bands").distinct().collect()]
    if not wanted:
        wanted, sizes = [0], [(1, 1, 1)]
    texts = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    df = computed_once(texts, words=_words(F.col("text")))
    df = computed_once(df.select("id", "words"), shingles=_hashed("words"))
    near = df.select("id", "shingles").where(F.arrays_overlap("shingles", F.array(*map(F.lit, wanted))))
    places = F.filter(F.transform("shingles", lambda s, i: F.when(s.isin(wanted), i + 1)), lambda p: p.isNotNull())
    near = computed_once(near, found=places, row=F.xxhash64("shingles"))
    near = computed_once(near, windows=F.concat(*(_windows("shingles", "found", *size) for size in sizes)))
    windows = near.select("id", "row", "windows").select("id", "row", F.inline("windows"))
    keyed = windows.select("id", "row", "length", "start", "offset", "around",
                           F.posexplode(_minima("window", "bands")).alias("band", "least"))
    notice_keys = table.select("license", "length", F.col("shingles").alias("notice"),
                               F.posexplode("minima").alias("band", "least"))
    hits = (keyed.withColumn("value", F.col("least.value")).drop("least")
            .join(F.broadcast(notice_keys.withColumn("value", F.col("least.value")).drop("least")),
                  ["length", "band", "value"]))
    share = F.size(F.array_intersect("notice", "around")) / F.col("length")
    shared = F.filter(F.transform("around", lambda s, i: F.when(F.array_contains("notice", s), i + F.col("offset"))),
                      lambda p: p.isNotNull())
    matches = (hits.withColumn("share", share).where(F.col("share") >= CONTAINMENT)
               .select("id", "row", "license", "share", "start", F.array_min(shared).alias("first"),
                       F.array_max(shared).alias("last")).distinct())
    every = (_best_of_each_place(matches).select("id", "license", "share", "start")
             .unionByName(_short_notices(texts, known)))
    best = F.max(F.struct(F.col("share"), (-F.col("start")).alias("back")))
    return (every.groupBy("id", "license").agg(best.alias("best"))
            .select(F.col("id").alias(id_col), "license", F.col("best.share").alias("containment"),
                    (-F.col("best.back") - 1).alias("first_word")))
