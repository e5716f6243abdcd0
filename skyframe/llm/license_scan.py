"""Finding licence notices in texts, with DataFrame functions only.

Five-word shingles of each text are compared with those of the known notices.
Overlapping windows of what is common retrieve notices by MinHash bands; a
notice counts as found if a window really contains enough of its shingles.

Shingles that no notice has cannot add to containment, so windows are made of the
others only, which leaves most texts without any window. Notices are classed by
size, up to each power of two, and each class has windows of twice its size that
overlap by half. So a notice lies whole in some window and is alike to it to a
known degree, for which the number of bands is set.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe.sources.tables import read_table

WORDS = 5
PERCENT = 80
# Of a window with 2c shingles, a notice of more than c/2 shingles has at least 0.8 * c/2; the union is at most 2.1c.
LEAST_SIMILARITY = 0.4 / 2.1
MISSED_SHARE = 1e-4

# Names that stand for a licence only where a work is put under it.
GRANTED = [
    ("0BSD", "Zero-Clause BSD License"), ("AGPL-3.0", "AGPLv3 License"), ("Apache-2.0", "Apache 2.0 License"), ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"), ("BSL-1.0", "Boost Software License"), ("GPL-2.0", "GPLv2 License"), ("GPL-3.0", "GPLv3 License"),
    ("ISC", "ISC License"), ("LGPL-2.1", "LGPLv2.1 License"), ("LGPL-3.0", "LGPLv3 License"), ("MIT", "MIT License"), ("Unlicense", "Unlicense License"),
    ("Zlib", "zlib License"),
]
GRANTS = [f"{verb} under the" for verb in ("licensed", "released", "distributed", "available", "published", "provided")] + ["terms of the", "subject to the"]
GNU = [("AGPL", "Affero General", "3"), ("GPL", "General", "2"), ("GPL", "General", "3"), ("LGPL", "Lesser General", "2.1"), ("LGPL", "Lesser General", "3")]
CC = [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
      ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]

# Licence notices by SPDX identifier: the words by which works name or grant their licence. They are kept
# short around what tells two licences apart, so that one's notice does not contain enough of another's. Full texts are found by their titles or first sentences.
NOTICES = [
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "the Apache License 2.0"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("EPL-1.0", "Eclipse Public License v1.0"),
    ("EPL-1.0", "Eclipse Public License, version 1.0"),
    ("EPL-2.0", "Eclipse Public License v2.0"),
    ("EPL-2.0", "Eclipse Public License 2.0"),
    ("EPL-2.0", "Eclipse Public License, version 2.0"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("GFDL-1.2", "GNU Free Documentation License, version 1.2"),
    ("GFDL-1.3", "GNU Free Documentation License, version 1.3"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted"),
    ("LGPL-2.0", "GNU Library General Public License, version 2"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License 2.0"),
    ("MPL-2.0", "Mozilla Public License, version 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software"),
    *[(name, f"{grant} {licence}") for name, licence in GRANTED for grant in GRANTS],
    *[(f"{name}-{v if '.' in v else v + '.0'}", f"GNU {kind} Public License{by}{v}") for name, kind, v in GNU for by in (", version ", " v")],
    *[(f"{name}-{v if '.' in v else v + '.0'}", f"terms of the GNU {kind} Public License as published by the Free Software Foundation, either version {v} of the License")
      for name, kind, v in GNU],
    *[(f"CC-{code}-4.0", f"Creative Commons {name} 4.0 International") for code, name in CC],
    *[(f"CC-{code}-4.0", f"under CC {code} 4.0") for code, _ in CC],
]


def bands_needed(similarity: float, missed: float) -> int:
    """Bands of one MinHash each, so that sets of this Jaccard similarity share none with probability ``missed`` at most."""
    return math.ceil(math.log(missed) / math.log(1 - similarity))


def split_words(text: Column) -> Column:
    """Lower-case runs of letters and digits; one empty word may stand at either end."""
    return F.split(F.lower(text), r"[^\p{L}\p{N}]+")


def shingle(words: Column, at: Column) -> Column:
    return F.xxhash64(*[F.get(words, at + i) for i in range(WORDS)])


def positions(words: Column) -> Column:
    """Where shingles start; none in texts that are too short."""
    return F.when(F.size(words) >= WORDS, F.sequence(F.lit(0), F.size(words) - WORDS)).otherwise(F.array().cast("array<int>"))


def min_hash(shingles: Column, seed: int) -> Column:
    return F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, F.lit(seed))))


def band_values(shingles: Column) -> Column:
    """The MinHash of each band, combined with the band's number."""
    return F.array(*[F.xxhash64(F.lit(b), min_hash(shingles, b)) for b in range(bands_needed(LEAST_SIMILARITY, MISSED_SHARE))])


def window_places(size: int, before: int) -> Column:
    """For each hit, the window of its class that starts ``before`` strides before the hit's own."""
    return F.transform("hits", lambda hit: F.struct(F.lit(size).alias("size"), (F.floor(hit["at"] / size) - before).cast("int").alias("start")))


def computed_once(value: Column) -> Column:
    """``value`` as the output of a generator, which the optimiser does not copy into each use of it."""
    return F.explode(F.array(value))


def scan_licenses(docs: DataFrame, notices: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Find ``notices (license, notice)`` in all texts.

    Returns one row per ``doc_id`` and ``license`` found: ``first_word``, the place
    (in words, from 0) of the first window's first known shingle, and ``contained``,
    the largest share of a notice's shingles in a window. Notices need five words;
    shorter ones are never found. Null, empty and short texts give no rows.
    Repeated rows count as one document; rows without doc_id count together. Other
    columns are not used. ``notices`` is a curated list: its shingles become part of the plan.
    """
    words = notices.where("license is not null and notice is not null").select("license", computed_once(split_words(F.col("notice"))).alias("words"))
    shingles = F.array_distinct(F.transform(positions(F.col("words")), lambda i: shingle(F.col("words"), i)))
    known = words.select("license", computed_once(shingles).alias("notice"))
    size_class = F.pow(F.lit(2), F.ceil(F.log2(F.size("notice")))).cast("int")
    known = known.where(F.size("notice") > 0).withColumn("size", size_class)
    universe = [r[0] for r in known.select(F.explode("notice")).distinct().collect()]
    sizes = [r[0] for r in known.select("size").distinct().collect()]

    text = docs.select("doc_id", computed_once(split_words(F.col("text"))).alias("words"))
    hits = F.filter(positions(F.col("words")), lambda i: shingle(F.col("words"), i).isin(universe))
    hits = F.transform(hits, lambda i: F.struct(i.alias("at"), shingle(F.col("words"), i).alias("shingle")))
    hits = text.select("doc_id", computed_once(hits).alias("hits"))
    places = [window_places(size, before) for size in sizes for before in (0, 1)]
    if not places:
        return docs.select("doc_id", F.lit("").alias("license"), F.lit(0).alias("first_word"), F.lit(0.0).alias("contained")).limit(0)
    windows = hits.where(F.size("hits") > 0).select("doc_id", "hits", F.explode(F.array_distinct(F.concat(*places))).alias("place"))
    windows = windows.select("doc_id", "hits", "place.*")
    inside = F.filter("hits", lambda hit: F.floor(hit["at"] / F.col("size")).between(F.col("start"), F.col("start") + 1))
    windows = windows.select("doc_id", "size", inside.alias("hits")).select(
        "doc_id", "size", F.get("hits", F.lit(0))["at"].alias("first_word"), F.array_distinct(F.col("hits.shingle")).alias("window")
    )
    retrieved = windows.withColumn("band", F.explode(band_values(F.col("window")))).join(
        known.withColumn("band", F.explode(band_values(F.col("notice")))), ["size", "band"]
    )
    contained = F.size(F.array_intersect("window", "notice")) / F.size("notice")
    found = retrieved.withColumn("contained", contained).where(F.col("contained") * 100 >= percent)
    return found.groupBy("doc_id", "license").agg(F.min("first_word").alias("first_word"), F.max("contained").alias("contained"))


def licensed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Licences named in each document."""
    return scan_licenses(read_table(spark, tables, "documents"), spark.createDataFrame(NOTICES, "license string, notice string"))
