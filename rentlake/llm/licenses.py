"""License notices in documents, found with Spark's own functions only.

Overlapping windows of a text, as long as a template, are compared by MinHash: each of the
``BANDS`` hash functions is a band of its own, so that a window as similar as 0.8 shares a
band with its template with a probability above 0.9999. The template's word shingles must
then lie in the text around the window.
"""

from __future__ import annotations

from functools import reduce
from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Notices that licenses ask to put into a work.
TEMPLATES = {
    "AGPL header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "BSD-3-Clause": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.",
    "BSL-1.0 permission": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
    "CC-BY-3.0": "This work is licensed under a Creative Commons Attribution 3.0 Unported License.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-NC-4.0 notice": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "CC-BY-NC-ND-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    "CC-BY-NC-SA-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    "CC-BY-ND-4.0": "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    "CC-BY-SA-3.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC0-1.0": "has waived all copyright and related or neighboring rights to",
    "CDDL-1.0": "The contents of this file are subject to the terms of the Common Development and Distribution License",
    "EPL": "This program and the accompanying materials are made available under the terms of the Eclipse Public License",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0 header": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    "GPL-3.0 header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "GPL header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "LGPL-2.1 header": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    "LGPL-3.0 header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    "MIT": "Released under the MIT License.",
    "MIT permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "MPL-1.1": "The contents of this file are subject to the Mozilla Public License Version 1.1",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "Zlib": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software.",
}
SHINGLE, PERCENT, BANDS = 5, 80, 6


def _words(text: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _shingles(words: Column) -> Column:
    """The hash of each run of five words, in order."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - SHINGLE + 1, F.lit(1)))
    return F.transform(starts, lambda i: F.xxhash64(F.array_join(F.slice(words, i, SHINGLE), " ")))


def _telling_words(text: str) -> set[str]:
    """Words in so many of a notice's shingles that no match can lack all of them."""
    words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
    shingles = [set(words[i : i + SHINGLE]) for i in range(len(words) - SHINGLE + 1)]
    chosen: set[str] = set()
    for word in sorted(set(words), key=lambda w: (-len(w), w)):
        if 100 * sum(bool(s & chosen) for s in shingles) > (100 - PERCENT) * len(shingles):
            break
        chosen.add(word)
    return chosen


def _hashed(mask: int) -> Column:
    """The shingles under another hash function."""
    return F.transform("shingles", lambda x: x.bitwiseXOR(F.lit(mask)))


def _windows_at(hit: Column, size: int, stride: int) -> Column:
    """Starts of the windows that hold a place."""
    last = F.floor((F.greatest(F.size("shingles") - size + 1, F.lit(1)) - 1) / stride)
    low, high = F.greatest(F.ceil((hit - size) / stride), F.lit(0)), F.least(F.floor((hit - 1) / stride), last)
    return F.when(low <= high, F.transform(F.sequence(low, high), lambda k: (k * stride + 1).cast("int"))).otherwise(F.array().cast("array<int>"))


def _places(notice: set[int], masks: list[int], size: int, stride: int) -> Column:
    """Windows that share a band with the notice and have enough of its shingles around them: ``start`` and ``share``."""
    least = [min(x ^ m for x in notice) for m in masks]
    # Only windows with a shingle that is the notice's least one in some band can share that band.
    hits = F.filter("near", lambda n: n["shingle"].isin([v ^ m for v, m in zip(least, masks)]))
    starts = F.array_distinct(F.flatten(F.transform(hits, lambda n: _windows_at(n["place"], size, stride))))
    target = F.array(*map(F.lit, sorted(notice)))

    def shares_band(i: Column) -> Column:
        return reduce(Column.__or__, [F.array_min(F.slice(F.col(f"band{b}"), i, size)) == v for b, v in enumerate(least)])

    def place(i: Column) -> Column:
        begin = F.greatest(i - stride, F.lit(1))
        return F.struct(i.alias("start"), (F.size(F.array_intersect(F.slice("shingles", begin, size + 2 * stride), target)) / len(notice)).alias("share"))

    return F.filter(F.transform(F.filter(starts, shares_band), place), lambda p: p["share"] >= PERCENT / 100)


def _best_share(i: int, notices: list[list[int]]) -> Column:
    """The notice's largest share at a place where no similar notice fits better; null if there is none."""
    own = notices[i]
    rivals = [k for k, other in enumerate(notices) if k != i and 2 * len({*own} & {*other}) >= len(own)]

    def beaten(p: Column, k: int) -> Column:
        shared = next(x for x in own if x in notices[k])
        begin, near = p["start"] + (own.index(shared) - notices[k].index(shared)), 2 * max(1, max(len(own), len(notices[k])) // 8)
        better = (lambda q: q["share"] >= p["share"]) if len(notices[k]) > len(own) else (lambda q: q["share"] > p["share"])
        return F.exists(f"places{k}", lambda q: better(q) & (F.abs(q["start"] - begin) <= near))

    places = F.filter(f"places{i}", lambda p: ~reduce(Column.__or__, [beaten(p, k) for k in rivals])) if rivals else F.col(f"places{i}")
    return F.array_max(F.transform(places, lambda p: p["share"]))


def find_licenses(docs: DataFrame, templates: dict[str, str] | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``license`` and ``containment`` for every notice in a text, once per row and template.

    At least 80 % of the template's distinct 5-word shingles must lie in a stretch of the text little longer than the
    template. Where similar notices overlap, only the best match counts, the longer one if both are whole. Case, punctuation and line breaks don't count. Null and empty texts hold none.
    Templates need five words or more.
    """
    templates = templates or TEMPLATES
    spark = docs.sparkSession
    notices = spark.createDataFrame([*templates.items()], "license string, text string").select("license", _shingles(_words(F.col("text"))).alias("shingles")).collect()
    telling = sorted(set().union(*map(_telling_words, templates.values())))
    # The explosion of one text keeps Spark from lower-casing it anew for each word looked for.
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.explode(F.array(F.lower(F.col(text)))).alias("text"))
    rows = rows.where(reduce(Column.__or__, [F.contains("text", F.lit(w)) for w in telling]))
    rows = rows.select("doc_id", _words(F.col("text")).alias("words")).select("doc_id", _shingles(F.col("words")).alias("shingles"))
    masks = [m - 2**63 for m in map(Random(BANDS).getrandbits, [64] * BANDS)]
    known = [n["shingles"] for n in notices]
    # A window shares a band only if it holds the shingle that is the notice's least one there.
    least = sorted({min(notice, key=lambda x: x ^ m) for notice in known for m in masks})
    rows = rows.select("doc_id", F.when(F.arrays_overlap("shingles", F.array(*map(F.lit, least))), F.col("shingles")).alias("shingles"))
    near = F.filter(F.transform("shingles", lambda x, i: F.struct((i + 1).alias("place"), x.alias("shingle"))), lambda n: n["shingle"].isin(least))
    rows = rows.select("doc_id", "shingles", near.alias("near"), *(_hashed(m).alias(f"band{i}") for i, m in enumerate(masks)))
    places = []
    for i, size in enumerate(map(len, known)):
        stride = max(1, size // 8)
        places.append(_places(set(known[i]), masks, size, stride).alias(f"places{i}"))
    found = [F.struct(F.lit(n["license"]).alias("license"), _best_share(i, known).alias("containment")) for i, n in enumerate(notices)]
    return rows.select("doc_id", *places).select("doc_id", F.explode(F.array(*found)).alias("found")).where("found.containment is not null").select("doc_id", "found.*")
