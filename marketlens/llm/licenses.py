"""License notices in documents.

Texts are cut into overlapping windows of eight words, one at every place.  A
window is described by MinHash values of its three-word shingles, each a band
of its own, so a notice that shares half of its shingles with a window meets
it in one of the ten bands with a probability over 99.9 percent.  Where bands
meet, the shingles themselves are compared.  A license is reported when a part
of the document, twice as long as the template, holds at least 90 percent of the
template's shingles, or all but those that one changed word in every eight
would cost.  Shingles with a number or a
license's name must all be there, since they tell similar notices apart.

Words are compared in lower case and without punctuation.  Everything is built
from Spark's own functions, and texts are scanned whole and once.

NULL and blank texts hold no notice.  Templates of under three words are
ignored.  Rows that are equal in id and text count once; an empty table gives
an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.word_places import hash_filter, may_hold, places, plain_words, ready_to_join, word

WINDOW = 8
SHINGLE = 3
BANDS = 10
CONTAINED = 0.9
# A template may have one changed word for so many of its words.
WORDS_PER_CHANGE = 8
# Words that tell one license from another.
TELLING = r"[0-9]|^(gnu|general|lesser|library|affero|apache|mozilla|mit|isc|bsd|cc|cc0|by|sa|nc|unlicense)$"

_GNU_HEADER = (
    "{} is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the "
    "Free Software Foundation, either version {} of the License, or (at your option) any later version"
)
_GNU = (
    ("GPL-2.0", "General Public License", "2", "This program"),
    ("GPL-3.0", "General Public License", "3", "This program"),
    ("LGPL-3.0", "Lesser General Public License", "3", "This library"),
    ("AGPL-3.0", "Affero General Public License", "3", "This program"),
)
_CREATIVE = (
    ("CC-BY-4.0", "Attribution 4.0 International"),
    ("CC-BY-SA-4.0", "Attribution-ShareAlike 4.0 International"),
    ("CC-BY-NC-4.0", "Attribution-NonCommercial 4.0 International"),
)
_IDENTIFIERS = (
    *("MIT", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "AGPL-3.0", "MPL-2.0", "ISC", "Unlicense"),
    *("CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0", "CC0-1.0"),
)

# Notices by which files and texts state their license: short lines, titles, file headers, identifiers, and
# passages of full license texts.
TEMPLATES = (
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "licensed under the GNU Affero General Public License, version 3"),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "dedicated to the public domain under CC0 1.0"),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("MIT", "The MIT License"),
    ("MIT", "MIT License Copyright (c)"),
    (
        "MIT",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software",
    ),
    ("Apache-2.0", "Apache License 2.0"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "under Apache 2.0"),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
    ),
    *((name, _GNU_HEADER.format(what, title, version)) for name, title, version, what in _GNU),
    *((name, f"GNU {title} {v}{version}") for name, title, version, _ in _GNU for v in ("version ", "v")),
    (
        "BSD",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer",
    ),
    (
        "BSD",
        "This software is provided by the copyright holders and contributors \"as is\" and any express or implied "
        "warranties, including, but not limited to, the implied warranties of merchantability and fitness for a "
        "particular purpose are disclaimed",
    ),
    *(("BSD", f"SPDX-License-Identifier: BSD-{n}-Clause") for n in (2, 3)),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "Mozilla Public License 2.0"),
    *((name, f"Creative Commons {title}") for name, title in _CREATIVE),
    ("CC0-1.0", "CC0 1.0 Universal"),
    (
        "ISC",
        "provided that the above copyright notice and this permission notice appear in all copies",
    ),
    (
        "Unlicense",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source "
        "code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means",
    ),
    *((name, f"SPDX-License-Identifier: {name}") for name in _IDENTIFIERS),
)


SHINGLES = [f"s{k}" for k in range(WINDOW - SHINGLE + 1)]


def _shingles() -> list[Column]:
    """Hashes of the shingles of a window as columns ``s0`` and on; NULL beyond the text."""
    return [
        F.when(word(k + SHINGLE - 1).isNotNull(), F.xxhash64(*[word(k + j) for j in range(SHINGLE)])).alias(name)
        for k, name in enumerate(SHINGLES)
    ]


def _bands() -> Column:
    """One MinHash value for each band, from the shingle columns."""
    values = []
    for band in range(BANDS):
        # Flipping fixed bits of random hashes orders them anew.
        flip = F.xxhash64(F.lit(band))
        values.append(F.xxhash64(F.lit(band), F.least(*[x.bitwiseXOR(flip) for x in map(F.col, SHINGLES)])))
    return F.array(*values)


def template_bands(templates: DataFrame) -> DataFrame:
    """Bands of all windows of all templates: ``(band, template, license, shingles, telling, n_shingles, n_telling, spare)``.

    ``templates`` has columns ``template``, ``license`` and ``text``.
    ``telling`` are the shingles that must not be missing, and ``spare`` is the
    number of others that may be.
    """
    words = templates.select("template", "license", plain_words(F.col("text")).alias("w"))
    every = F.transform(F.sequence(F.lit(1), F.size("w") - SHINGLE + 1), lambda k: F.slice("w", k, SHINGLE))
    every = F.array_distinct(every)
    telling = F.filter(every, lambda shingle: F.exists(shingle, lambda x: x.rlike(TELLING)))
    facts = {
        "n_shingles": F.size(every),
        "n_telling": F.size(telling),
        "spare": SHINGLE * F.floor(F.size("w") / WORDS_PER_CHANGE),
    }
    known = ["template", "license", *facts]
    rows = words.where(F.size("w") >= SHINGLE).withColumns(facts).select(*known, F.inline(places(F.col("w"), 0, WINDOW - 1)))
    # A template that is shorter than a window has one window; a longer one has only whole windows.
    whole = word(SHINGLE - 1).isNotNull() & ((F.col("at") == 0) | word(WINDOW - 1).isNotNull())
    tells = [
        F.exists(F.array(*[word(k + j) for j in range(SHINGLE)]), lambda x: x.rlike(TELLING)).alias(f"t{k}")
        for k in range(len(SHINGLES))
    ]
    windows = rows.where(whole).select(*known, *_shingles(), *tells)
    return windows.select(
        F.explode(_bands()).alias("band"),
        *known,
        F.array_compact(F.array(*SHINGLES)).alias("shingles"),
        F.array_compact(F.array(*[F.when(F.col(f"t{k}"), F.col(x)) for k, x in enumerate(SHINGLES)])).alias("telling"),
    )


def find_licenses(
    documents: DataFrame,
    templates: DataFrame,
    contained: float = CONTAINED,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Licenses that documents state.

    Returns ``(<id_column>, license, word_at, containment)``: where the best
    matching template of a license begins to match, counted in words, and the
    share of its shingles that the document holds near there.
    """
    bands = template_bands(templates)
    known = hash_filter(bands.select("band"))
    text = F.col(text_column)
    rows = documents.select(
        F.col(id_column).alias("id"), F.xxhash64(F.col(id_column), text).alias("key"), plain_words(text).alias("w")
    ).select("id", "key", F.inline(places(F.col("w"), 0, WINDOW - 1)))
    hits = (
        rows.where(word(SHINGLE - 1).isNotNull())
        .select("id", "key", "at", *_shingles())
        .withColumn("band", F.explode(_bands()))
        .where(may_hold(known, F.col("band")))
    )
    held = F.array_intersect(F.array_compact(F.array(*SHINGLES)), F.col("shingles"))
    met = ready_to_join(hits).join(bands, "band")
    facts = ["id", "key", "template", "license", "n_shingles", "n_telling", "spare"]
    # Parts overlap by half, so whatever is no longer than the template lies in one of them as a whole.
    half = F.floor(F.col("at") / (F.col("n_shingles") + SHINGLE + WINDOW))
    near = met.withColumn("part", F.explode(F.array(half, half - 1)))
    found = near.select(*facts, "part", "at", "telling", F.explode(held).alias("shingle"))
    tells = F.array_contains("telling", F.col("shingle"))
    missing = F.col("n_shingles") - F.col("n")
    return (
        found.groupBy(*facts, "part", "shingle")
        .agg(F.min("at").alias("at"), F.max(tells.cast("int")).alias("tells"))
        .groupBy(*facts, "part")
        .agg(F.min("at").alias("at"), F.count("*").alias("n"), F.sum("tells").alias("told"))
        .withColumn("containment", F.col("n") / F.col("n_shingles"))
        .where((F.col("told") >= F.col("n_telling")) & ((F.col("containment") >= contained) | (missing <= F.col("spare"))))
        .groupBy("id", "key", "license")
        .agg(F.max(F.struct("containment", -F.col("at"))).alias("best"))
        .select(
            F.col("id").alias(id_column),
            "license",
            (-F.col("best.col2")).alias("word_at"),
            F.col("best.containment").alias("containment"),
        )
    )


def notice_templates(spark: SparkSession) -> DataFrame:
    """The templates of this module as a DataFrame."""
    rows = [(i, name, text) for i, (name, text) in enumerate(TEMPLATES)]
    return spark.createDataFrame(rows, "template int, license string, text string")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in the documents."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_licenses(documents, notice_templates(spark))
