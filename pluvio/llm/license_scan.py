"""License phrases and notices in documents, found by voting on diagonals.

Every pair of neighbouring words of every document is looked up among the
templates' words. A hit votes for its diagonal: the document word at which the
template would begin. A phrase stands where all its words vote for one
diagonal. A notice may have words added or left out, which moves its later
votes to a neighbouring diagonal, so neighbours are merged before the share of
its words is judged. Everything is DataFrame functions; only hits are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pluvio.llm.contamination import plain_words

# Phrases that name a license, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# How licenses begin, or the notice that they ask for in each file, and their labels. At most 64 words each.
NOTICES = {
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met": "bsd",
    "Licensed under CC BY-NC 4.0": "cc-by-nc-4.0",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by-4.0",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa-4.0",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation": "gpl",
    "licensed under the GNU General Public License, version 3": "gpl-3.0",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
    "Public License as published by the Free Software Foundation": "lgpl",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction": "mit",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2.0",
    "This is free and unencumbered software released into the public domain": "unlicense",
}

PHRASE_GRAM, NOTICE_GRAM = 2, 3  # words in a gram
NEIGHBOURS = 4  # words that may be added to or missing from a notice before its votes count as another place
SHARE = 0.8  # of a notice's grams must stand there


def _grams(table: DataFrame, *keys: str) -> DataFrame:
    """(keys, at, first, second, third): every word that has a next one, with the two that follow (the last may be null)."""
    n = F.size("words")
    zipped = F.arrays_zip(F.col("words").alias("first"), F.slice("words", F.lit(2), n).alias("second"), F.slice("words", F.lit(3), n).alias("third"))
    return table.select(*keys, F.posexplode(zipped).alias("at", "gram")).select(*keys, "at", "gram.*").where("second IS NOT NULL")


def _templates(docs: DataFrame) -> DataFrame:
    """(template, label, exact, n, t_pair, t_at, t_first, t_second, t_third): the grams of all phrases and notices.

    ``n`` is the number of grams of the template. t_third is null for phrases,
    whose grams have two words.
    """
    rows = [(text, label, exact) for texts, exact in ((PHRASES, True), (NOTICES, False)) for text, label in texts.items()]
    listed = F.array(*[F.struct(F.lit(i).alias("template"), F.lit(t).alias("text"), F.lit(label).alias("label"), F.lit(e).alias("exact")) for i, (t, label, e) in enumerate(rows)])
    table = docs.sparkSession.range(1).select(F.inline(listed)).withColumn("words", plain_words(F.col("text")))
    n = F.size("words") - F.when(F.col("exact"), PHRASE_GRAM).otherwise(NOTICE_GRAM) + 1
    grams = _grams(table.withColumn("n", n), "template", "label", "exact", "n").where("at < n")
    return grams.select(
        "template", "label", "exact", "n",
        _pair(F.col("first"), F.col("second")).alias("t_pair"),
        F.col("at").alias("t_at"),
        F.col("first").alias("t_first"),
        F.col("second").alias("t_second"),
        F.when(~F.col("exact"), F.col("third")).alias("t_third"),
    )


def _pair(first: Column, second: Column) -> Column:
    return F.xxhash64(first, second)


def license_scan(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    n_base counts the places where a phrase of PHRASES stands, first_word and
    last_word are the first and last word number at which one begins (null
    without one), and base_labels their labels. labels adds those of the
    notices of which at least SHARE of the grams stand in one place, in order.
    Both are sorted, without repeats, and joined by commas. score is the share
    of the best template found, 1 for a phrase.

    ``docs`` needs doc_id and text; other columns are not read. Words are runs
    of ASCII letters, digits and all characters above 0x7F, A-Z in lower case.
    A null or empty text has no words and no labels. Rows that repeat an id, or
    have none, are judged one by one.
    """
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), plain_words(F.col("text")).alias("words"))
    hits = _grams(keyed, "doc_id", "text_key").withColumn("pair", _pair(F.col("first"), F.col("second"))).join(
        F.broadcast(_templates(docs)),  # a few hundred rows, from the constants above
        on=[
            F.col("pair") == F.col("t_pair"),
            F.col("first") == F.col("t_first"),
            F.col("second") == F.col("t_second"),
            F.col("t_third").isNull() | (F.col("third") == F.col("t_third")),
        ],
    )
    document = ["doc_id", "text_key"]
    vote = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("t_at"))
    diagonals = hits.groupBy(*document, "template", "label", "exact", "n", (F.col("at") - F.col("t_at")).alias("diagonal")).agg(F.bit_or(vote).alias("votes"))
    near = Window.partitionBy(*document, "template").orderBy("diagonal").rangeBetween(0, NEIGHBOURS)
    merged = F.when(F.col("exact"), F.col("votes")).otherwise(F.bit_or("votes").over(near))
    places = diagonals.withColumn("share", F.bit_count(merged) / F.col("n"))
    base = F.col("exact") & (F.col("share") == 1)
    found = places.groupBy(*document).agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("diagonal"))).alias("first_word"),
        F.max(F.when(base, F.col("diagonal"))).alias("last_word"),
        F.collect_set(F.when(base, F.col("label"))).alias("base_labels"),
        F.collect_set(F.when(base | (~F.col("exact") & (F.col("share") >= SHARE)), F.col("label"))).alias("labels"),
        F.max(F.when(base | ~F.col("exact"), F.col("share"))).alias("score"),
    )

    def joined(labels: str) -> Column:
        return F.coalesce(F.array_join(F.array_sort(labels), ","), F.lit("")).alias(labels)

    d, f = keyed.select(*document, F.size("words").cast("long").alias("n_words")).alias("d"), found.alias("f")
    return d.join(f, F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("d.text_key") == F.col("f.text_key")), "left").select(
        "d.doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long"),
        F.col("last_word").cast("long"),
        joined("base_labels"),
        joined("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
