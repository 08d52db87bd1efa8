"""License notices in texts: fixed phrases, and runs of words that hold most words of a known notice.

The second is an exact set-similarity join between the runs of words of all texts and the
templates.  A run matches when it is hardly longer than a template, contains at least CONTAINMENT
of its distinct words, and all of its telling ones; line breaks don't matter, so wrapped notices are
found.  Words are put in one order for the whole corpus, rare ones first.  A match must then share a
word among the first few of both sides, so only runs with such a word meet a template; their lengths
and the places of the shared word rule out most of these before the sets are compared.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.common import cut_lineage, once_per_row, read_documents, text_or_empty

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


class Notice(NamedTuple):
    """A known notice.  Without all words of ``telling`` a text isn't taken for it.

    Where another notice has the same telling words and more, the fuller one wins.
    """

    label: str
    text: str
    telling: str = ""


# Opening sentences of common license notices.
TEMPLATES = (
    Notice("apache", "Licensed under the Apache License, Version 2.0", "apache license"),
    Notice("mit", "Released under the MIT License", "mit license"),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "permission granted software"),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", "redistribution binary"),
    Notice("gpl", "This work is licensed under the GNU General Public License, version 3", "gnu general public license"),
    Notice("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License", "gnu general public license"),
    Notice("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License", "commons attribution"),
    Notice("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "commons attribution sharealike"),
    Notice("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "commons attribution noncommercial"),
    Notice("cc-by-nd", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License", "commons attribution noderivatives"),
    Notice("cc-by-nc-sa", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
           "commons attribution noncommercial sharealike"),
    Notice("cc-by-nc-nd", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
           "commons attribution noncommercial noderivatives"),
    Notice("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla public license"),
)
CONTAINMENT = 0.8

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"  # what separates words: ASCII other than letters and digits


def words_of(text: Column) -> Column:
    """Words of ``text`` in their own case: runs of ASCII letters, digits and all other characters beyond ASCII."""
    return F.array_remove(F.split(text, GAP), "")


def phrase_places(text: Column) -> Column:
    """Array of (start, label) of every place where the words of a phrase stand in a row; A-Z count as a-z."""
    words = words_of(F.translate(text, UPPER, LOWER))

    def places(words: Column, phrase: str) -> Column:
        parts, label = phrase.split(), PHRASES[phrase]
        starts = F.filter(F.transform(words, lambda w, i: F.when(w == parts[0], i)), lambda i: i.isNotNull())
        for k, part in enumerate(parts[1:], 1):
            starts = _followed(starts, words, k, part)
        return F.transform(starts, lambda i: F.struct(i.alias("start"), F.lit(label).alias("label")))

    found = F.flatten(F.transform(F.array(words), lambda w: F.concat(*[places(w, p) for p in PHRASES])))
    likely = "|".join(GAP.join(p.split()) for p in PHRASES)
    return F.when(text.rlike(f"(?i:{likely})"), found).otherwise(F.array().cast("array<struct<start:int,label:string>>"))


def _followed(starts: Column, words: Column, k: int, part: str) -> Column:
    """Those of ``starts`` whose ``k``-th next word is ``part``."""
    return F.filter(starts, lambda i: F.get(words, i + k) == part)


class Sought(NamedTuple):
    """What the join needs of a notice: its words, how many a match shares, and within how many words."""

    label: str
    words: set[str]
    least: int
    span: int
    telling: set[str]
    barred: set[str]  # telling words of fuller notices


def sought(templates: Sequence[tuple[str, ...]], containment: float) -> list[Sought]:
    """The templates, each (label, text) or (label, text, telling words), prepared for the join."""
    notices, found = [Notice(*t) for t in templates], []
    telling = [set(n.telling.lower().split()) for n in notices]
    for notice, own in zip(notices, telling, strict=True):
        words = "".join(c if c.isalnum() else " " for c in notice.text.lower()).split()
        if not own <= set(words):
            raise ValueError(f"telling words {sorted(own - set(words))} are not in the notice {notice.text!r}")
        barred = set().union(*(other - own for other in telling if own and own < other))
        least = math.ceil(containment * len(set(words)) - 1e-9)
        found.append(Sought(notice.label, set(words), least, math.ceil(len(words) / containment - 1e-9), own, barred))
    return found


def runs(text: Column, sets: list[Sought]) -> Column:
    """Overlapping runs of a text's words, as array of (words, run), such that every span of a template lies in one.

    ``words`` are the distinct words that any template has.  Runs without a telling word are left
    out.  For a template that names none, these are its longest ones: a match lacks too few words to
    miss them all.
    """
    known = F.lit(sorted(set().union(*(t.words for t in sets))))
    long_first = {w: (-len(w), w) for t in sets for w in t.words}
    signs = F.lit(sorted(set().union(*(
        sorted(t.telling or t.words, key=long_first.get)[: 1 if t.telling else len(t.words) - t.least + 1] for t in sets))))
    step = max(t.span for t in sets)

    def cut(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - 1, F.lit(0)), F.lit(step))
        return F.filter(F.transform(starts, lambda i: F.slice(words, i + 1, 2 * step)), lambda run: F.arrays_overlap(run, signs))

    found = F.flatten(F.transform(F.array(words_of(F.lower(text))), cut))
    return F.transform(found, lambda run: F.struct(F.array_intersect(run, known).alias("words"), run.alias("run")))


def match_templates(blocks: DataFrame, templates: Sequence[tuple[str, ...]] = TEMPLATES, containment: float = CONTAINMENT) -> DataFrame:
    """doc_id, label and share for every template and row of ``blocks`` (doc_id, words) that match.

    ``words`` are a block's distinct words that any template has.  The order of words comes from
    their frequency in all these blocks; it decides how few pairs are compared, never the result.
    Where a column ``run`` holds words in their order, those that match must lie within the
    template's span.
    """
    spark, sets = blocks.sparkSession, sought(templates, containment)
    often = {r["w"]: r["count"] for r in blocks.select(F.explode("words").alias("w")).groupBy("w").count().collect()}
    order = sorted(set().union(*(t.words for t in sets)), key=lambda w: (often.get(w, 0), w))
    starts = []
    for t in sets:
        ranked = [w for w in order if w in t.words]
        rest = (ranked, t.least, t.span, sorted(t.telling), sorted(t.barred))
        starts += [(t.label, *rest, w, at) for at, w in enumerate(ranked[: len(ranked) - t.least + 1])]
    index = spark.createDataFrame(
        starts, "label string, template array<string>, least int, span int, telling array<string>, barred array<string>, word string, t_at int")
    fewest = min(t.least for t in sets)
    run = F.col("run") if "run" in blocks.columns else F.lit(None).cast("array<string>")
    ranked = blocks.select("doc_id", run.alias("run"), F.array_intersect(F.lit(order), "words").alias("line")).where(F.size("line") >= fewest)
    front = ranked.select("doc_id", "run", "line", F.posexplode(F.slice("line", F.lit(1), F.size("line") - fewest + 1)).alias("l_at", "word"))
    left = F.least(F.size("template") - F.col("t_at"), F.size("line") - F.col("l_at"))
    met = front.join(F.broadcast(index), "word").where((F.size("line") >= F.col("least")) & (left >= F.col("least")))
    met = met.where(F.size(F.array_intersect("line", "template")) >= F.col("least"))
    # The words are compared again within every span of the template's length.
    met = met.withColumn("span", F.when(F.col("run").isNull(), F.size("line")).otherwise(F.col("span")))
    body = F.coalesce("run", "line")
    spans = F.transform(F.sequence(F.lit(1), F.greatest(F.size(body) - F.col("span") + 1, F.lit(1))), lambda i: F.slice(body, i, F.col("span")))
    told = F.filter(spans, lambda x: (F.size(F.array_except("telling", x)) == 0) & ~F.arrays_overlap(x, F.col("barred")))
    shared = F.array_max(F.transform(told, lambda x: F.size(F.array_intersect(x, "template"))))
    met = met.withColumn("shared", shared).where(F.col("shared") >= F.col("least"))
    return met.select("doc_id", "label", (F.col("shared") / F.size("template")).alias("share"))


def scan_licenses(docs: DataFrame, templates: Sequence[tuple[str, ...]] = TEMPLATES, containment: float = CONTAINMENT) -> DataFrame:
    """Per text: n_words, n_base, first_word, last_word, base_labels, labels and score.

    ``n_base`` counts all places of the phrases, ``first_word`` and ``last_word`` are the smallest
    and largest word number (from 0) where one starts, null if there is none.  ``labels`` adds those
    of matching ``templates``.  ``score`` is the largest share of a notice that was found, 1 for a
    phrase.  A null text counts as empty; rows that repeat a doc_id, or have none, are judged each on
    their own.
    """
    sets = sought(templates, containment)
    fewest = min(t.least for t in sets)
    read = docs.select("doc_id", text_or_empty().alias("text"))
    told = read.select(
        "doc_id", F.size(words_of(F.col("text"))).cast("long").alias("n_words"), phrase_places(F.col("text")).alias("places"),
        F.filter(runs(F.col("text"), sets), lambda x: F.size(x["words"]) >= fewest).alias("runs"))
    # The texts are read once; what is left of them is short.
    told = cut_lineage(told.select("doc_id", F.monotonically_increasing_id().alias("row"), once_per_row("n_words", "places", "runs")))
    found = match_templates(told.select(F.col("row").alias("doc_id"), F.inline("runs")), templates, containment)
    found = found.groupBy(F.col("doc_id").alias("row")).agg(F.collect_set("label").alias("more"), F.max("share").alias("share"))
    base = F.array_distinct("places.label")
    every = F.array_union(base, F.coalesce("more", F.array().cast("array<string>")))
    return told.join(found, "row", "left").select(
        "doc_id", "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").cast("long").alias("first_word"),
        F.array_max("places.start").cast("long").alias("last_word"),
        F.array_join(F.sort_array(base), ",").alias("base_labels"),
        F.array_join(F.sort_array(every), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document in ``folder``."""
    return scan_licenses(read_documents(spark, folder))
