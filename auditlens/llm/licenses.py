"""License scan: find license notices in texts, even if a few of their words differ.

Notices and overlapping windows of the texts are compared as sets of five-word shingles; a shorter
notice is a single shingle of its own length, and the texts are cut into such shingles too. MinHash
bands find the notices that a window may hold, and the shared shingles then decide. Everything is
built from Spark's own column functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.llm.common import read_documents

# Opening or typical sentences of common public licenses and of notices that name them.
NOTICES = {
    "All rights reserved": "All rights reserved",
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0 header": "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
           "following conditions are met",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "GPL-3.0 notice": "This work is licensed under the GNU General Public License, version 3",
    "GPL header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
                  "License as published by the Free Software Foundation",
    "MIT notice": "Released under the MIT License",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}


@dataclass(frozen=True)
class ScanSettings:
    """words: of a shingle, at most. share: of a notice's shingles that a window must hold.

    bands of one minimum each: a window is at most four times as large as the notices it is made for, so its
    similarity to one that it holds is 0.19 or more, and 48 bands miss it with a chance of 0.00004.
    block: notices looked for in one pass over the texts.
    """

    words: int = 5
    share: float = 0.8
    bands: int = 48
    block: int = 2000


def split_words(text: str | Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def shingle_hashes(words: str, size: str) -> Column:
    """A hash of each run of as many words as the column ``size`` says; none for a shorter text."""
    return F.expr(f"""CASE WHEN size({words}) >= {size}
        THEN transform(sequence(1, size({words}) - {size} + 1), i -> xxhash64(slice({words}, i, {size})))
        ELSE array() END""")


def band_minima(shingles: str, bands: int) -> Column:
    """The least value of each band's hash function over a set of shingles."""
    return F.expr(f"transform(sequence(1, {bands}), band -> array_min(transform({shingles}, s -> xxhash64(s, band))))")


def computed(column: Column) -> Column:
    """The column as a generator's output: computed once per row, not again for each later use."""
    return F.explode(F.array(column))


def notice_table(spark: SparkSession, notices: dict[str, str]) -> DataFrame:
    """(notice, text) of a dictionary, without data from Python workers."""
    rows = F.array(*[F.struct(F.lit(name).alias("notice"), F.lit(text).alias("text")) for name, text in notices.items()])
    return spark.range(1).select(F.inline(rows))


def _scan(texts: DataFrame, notices: DataFrame, known: list[int], steps: dict[int, list[int]], settings: ScanSettings) -> DataFrame:
    """Windows of the texts (doc_id, words) that hold a notice.

    known: hashes of the notices' shingles. steps: by the length of a shingle, those between the windows made for short
    and for long notices.
    """
    def may_hold(shingles: str) -> Column:
        return F.arrays_overlap(shingles, F.array(*map(F.lit, known)))

    # Sets without a common shingle have no common minimum either, so such texts and windows can be left out at once.
    lengths = F.array(*[F.struct(F.lit(length).alias("length"), F.array(*map(F.lit, own)).alias("steps"))
                        for length, own in steps.items()])
    windows = (texts.select("*", F.inline(lengths))
               .select("doc_id", "steps", computed(shingle_hashes("words", "length")).alias("shingles")).where(may_hold("shingles"))
               .select("doc_id", "shingles", F.explode("steps").alias("step"))
               .select("*", F.explode(F.expr("sequence(0, greatest(0, size(shingles) - 1) div step)")).alias("k"))
               .select("doc_id", "step", (F.col("k") * F.col("step")).cast("int").alias("start"),
                       computed(F.expr("slice(shingles, CAST(k * step AS INT) + 1, 2 * step)")).alias("window"))
               .where(may_hold("window")))
    banded = windows.select("*", F.posexplode(band_minima("window", settings.bands)).alias("band", "least"))
    keys = notices.select("notice", "step", "shingles", F.posexplode(band_minima("shingles", settings.bands)).alias("band", "least"))
    pairs = banded.join(keys, ["step", "band", "least"]).dropDuplicates(["doc_id", "start", "notice"])
    return (pairs.withColumn("share", F.size(F.array_intersect("shingles", "window")) / F.size("shingles"))
            .where(F.col("share") >= settings.share).select("doc_id", "notice", "start", "share"))


def find_notices(docs: DataFrame, notices: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 settings: ScanSettings = ScanSettings()) -> DataFrame:
    """(doc_id, notice, share, start) for each notice (notice, text) that a document holds.

    share: of the notice's shingles found in the best window. start: the word at which the first such window
    begins. Null and empty texts, and notices without words, give no rows; repeated rows are reported once,
    rows without an id under a null id. Other columns play no part.
    """
    prepared = (notices.select("notice", computed(split_words("text")).alias("words")).where("size(words) > 0")
                .withColumn("length", F.least(F.size("words"), F.lit(settings.words)))
                .select("notice", "length", computed(F.array_distinct(shingle_hashes("words", "length"))).alias("shingles"))
                .withColumn("step", F.pow(F.lit(2), F.ceil(F.log2(F.size("shingles")))).cast("int")))
    texts = docs.select(F.col(id_col).alias("doc_id"), computed(split_words(F.col(text_col))).alias("words"))
    blocks, found = 1 + prepared.count() // settings.block, []
    for block in range(blocks):
        part = prepared.where(F.pmod(F.xxhash64("notice"), F.lit(blocks)) == block)
        known = part.agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("shingles")))).alias("hashes"),
                         F.array_sort(F.collect_set(F.struct("length", "step"))).alias("steps")).first()
        if known.hashes:
            steps = {length: [step for other, step in known.steps if other == length] for length, _ in known.steps}
            found.append(_scan(texts, part, known.hashes, steps, settings))
    if not found:
        return texts.limit(0).select("doc_id", F.lit("").alias("notice"), F.lit(0.0).alias("share"), F.lit(0).alias("start"))
    return (reduce(DataFrame.unionByName, found).groupBy("doc_id", "notice")
            .agg(F.max("share").alias("share"), F.min_by("start", F.struct(-F.col("share"), "start")).alias("start")))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document and license notice found in it: how much of the notice, and where."""
    return find_notices(read_documents(spark, data_dir), notice_table(spark, NOTICES))
