"""Licence notices in texts, by their likeness to templates.

A block of text, either a line or a paragraph of several lines, is lower-cased and
stripped of punctuation. Each run of a template's length in it, and the whole block, is
compared with the template by the Dice coefficient of their sets of word pairs, so other
text beside a notice doesn't hide it. Lines without letters or digits, such as those of
comment marks, part paragraphs like blank ones. Only blocks that hold enough of a
template's pairs are searched for it. Null and blank texts have no notices; repeated rows
give repeated results.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Licence id and the text of a notice that declares it.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("all-rights-reserved", "All rights reserved."),
)


def words_of(block: Column) -> Column:
    return F.filter(F.split(F.lower(block), "[^\\p{L}\\p{N}]+"), lambda w: w != "")


def word_pairs(words: Column) -> Column:
    """The set of neighbouring word pairs; the first and last word also pair with nothing."""
    return F.array_distinct(F.zip_with(
        F.concat(F.array(F.lit("")), words), F.concat(words, F.array(F.lit(""))), lambda a, b: F.concat_ws(" ", a, b)))


def _bound(value: Column, body) -> Column:
    """body(value), with the value worked out once."""
    return F.transform(F.array(value), body)[0]


def _best_run(words: Column, known: Column) -> Column:
    """The run of words most like a template: dice, first word and the one after the last."""
    def likeness(start: Column, size: Column) -> Column:
        dice = _bound(word_pairs(F.slice(words, start + 1, size)), lambda p: (
            2 * F.size(F.array_intersect(p, known["pairs"])) / (F.size(p) + F.size(known["pairs"]))))
        return F.struct(dice.alias("dice"), start.alias("start"), (start + size).alias("end"), known["license"].alias("license"))

    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - known["size"], F.lit(0)))
    runs = F.transform(starts, lambda i: likeness(i, F.least(known["size"], F.size(words))))
    return F.array_max(F.concat(runs, F.array(likeness(F.lit(0), F.size(words)))))


def _notices(hits: Column) -> Column:
    """Hits without those that overlap a better one, or are of the same licence as one."""
    return F.filter(hits, lambda h: ~F.exists(hits, lambda g: (g["dice"] > h["dice"]) & (
        (g["license"] == h["license"]) | ((g["start"] < h["end"]) & (h["start"] < g["end"])))))


def scan(docs: DataFrame, least: float = 0.8, templates: tuple[tuple[str, str], ...] = TEMPLATES,
         text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """A row for each block and licence that it has a notice of, with a Dice coefficient of least or more.

    Columns: those in keep, the block (text and number within the document, lines first),
    license and dice, the best over the licence's templates. Of notices that overlap, the
    most similar counts; ties give a row each. What stands in one line is not listed for
    its paragraph again.
    """
    rows = docs.sparkSession.createDataFrame([(i, t) for i, (_, t) in enumerate(templates)], "i int, t string")
    rows = rows.select("i", words_of(F.col("t")).alias("words")).select("i", F.size("words").alias("size"), word_pairs(F.col("words")).alias("pairs")).orderBy("i").collect()
    # The first and last pair of a run may stand elsewhere in the block with other words.
    need = [math.ceil(len(r["pairs"]) * least / (2 - least) - 1e-9) - 2 for r in rows]
    known = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(r["size"]).alias("size"), F.lit(n).alias("need"), F.array(*map(F.lit, r["pairs"])).alias("pairs"))
                      for (name, _), r, n in zip(templates, rows, need, strict=True)])
    every = sorted({p for r in rows for p in r["pairs"]})

    def found(words: Column) -> Column:
        def search(held: Column) -> Column:
            fitting = F.filter(known, lambda t: F.size(F.array_intersect(held, t["pairs"])) >= t["need"])
            hits = F.filter(F.transform(fitting, lambda t: _best_run(words, t)), lambda h: h["dice"] >= least)
            return F.when(F.size(held) >= min(need), _bound(hits, _notices))
        return _bound(F.filter(word_pairs(words), lambda p: p.isin(every)), search)

    paragraphs = F.filter(F.split(text, "\n(?:[^\\p{L}\\p{N}\n]*\n)+"), lambda p: F.trim(p).contains("\n"))
    blocks = docs.select(*keep, F.posexplode(F.concat(F.split(text, "\n"), paragraphs)).alias("block_no", "block"))
    hits = blocks.select("*", F.explode(_bound(words_of(F.col("block")), found)).alias("_hit"))
    # Words before the end of each line; a notice within one line has none of these inside.
    ends = F.transform(F.split("block", "\n"), lambda x: F.size(words_of(x)))
    ends = F.transform(F.sequence(F.lit(1), F.size(ends)), lambda i: F.aggregate(F.slice(ends, 1, i), F.lit(0), lambda a, b: a + b))
    across = F.exists(ends, lambda e: (e > F.col("_hit.start")) & (e < F.col("_hit.end")))
    hits = hits.where(~F.col("block").contains("\n") | across)
    return hits.select(*keep, "block_no", "block", "_hit.license", "_hit.dice")
