"""Find license names and notices in texts by votes on alignment diagonals."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from mixspark.llm.words import NOT_ALPHANUMERIC, Words, list_array, text_bytes, text_slices

#: Short phrases that name a license, with its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Notices that files carry, with the label of their license.
NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "gpl-3",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation": "gpl",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "mit",
    "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License.": "apache-2",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "cc-by-sa",
}

_K = 3
#: Stands for the text itself among its word runs, so that texts without a hit keep a row.
_TEXT = 0


def _words(texts: list[str]) -> Words:
    return Words([t.encode() for t in texts], NOT_ALPHANUMERIC, lower=True)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: number of words and the hashes of all runs of three words, in order."""
    for batch in text_slices(batches):
        words = Words(text_bytes(batch), NOT_ALPHANUMERIC, lower=True)
        runs, at = words.ngrams(_K)
        per_text = np.bincount(words.text_of[at], minlength=batch.num_rows)
        starts = np.cumsum(per_text) - per_text
        values = np.insert(runs.view(np.int64), starts, _TEXT)
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("row_id", "doc_id")), pa.array(words.counts), list_array(values, per_text + 1)], names=["row_id", "doc_id", "n_words", "runs"])


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES, min_score: float = 0.8, max_shift: int = 3) -> DataFrame:
    """Find licenses in every whole text of ``docs (doc_id, text)``; one row per row of ``docs``.

    Returns ``doc_id, n_words`` and ``spans``, an array of ``(label, exact, first_word,
    last_word, score)`` in order of first word, words counted from 0. Words are runs of
    letters and digits in lower case. A phrase is found where all its words stand in a row
    (``exact``); a notice where at least ``min_score`` of its runs of three words do, in place
    or moved by up to ``max_shift`` inserted or missing words. A null or empty text has no
    words and no spans. Phrases and notices need at least three words.

    Hashes of all three-word runs are joined to their positions in the templates, which are
    a few thousand rows given by the caller and therefore broadcast. Hits with the same
    distance between text and template position lie on one diagonal; they are counted per
    diagonal before the shuffle, neighbouring diagonals are merged, and the merged span is
    checked against the template's length.
    """
    spark = docs.sparkSession
    texts = [*phrases, *notices]
    templates = _words(texts)
    if len(texts) and templates.counts.min() < _K:
        raise ValueError(f"a phrase or notice has fewer than {_K} words")
    runs, at = templates.ngrams(_K)
    owner = templates.text_of[at]
    rows = [(_TEXT, -1, 0), *zip(runs.view(np.int64).tolist(), owner.tolist(), (at - templates.first[owner]).tolist())]
    positions = spark.createDataFrame(rows, "run long, template int, offset int")
    about = [(label, i < len(phrases), int(n)) for i, (label, n) in enumerate(zip([*phrases.values(), *notices.values()], templates.counts))]

    keyed = docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", "text")
    hashed = keyed.mapInArrow(_runs, keyed.drop("text").schema.add("n_words", "long").add("runs", ArrayType(LongType())))
    hits = hashed.select("row_id", "doc_id", "n_words", F.posexplode("runs").alias("at", "run")).join(F.broadcast(positions), "run")
    diagonals = hits.groupBy("row_id", "doc_id", "n_words", "template", (F.col("at") - F.col("offset") - 1).alias("diagonal")).agg(F.count("*").alias("votes"), F.min("offset").alias("low"), F.max("offset").alias("high"))
    voted = diagonals.groupBy("row_id", "doc_id", "n_words").agg(F.collect_list(F.when(F.col("template") >= 0, F.struct("template", "diagonal", "votes", "low", "high"))).alias("diagonals"))
    merge = F.udf(lambda found: merge_diagonals(found, about, min_score, max_shift), "array<struct<label:string,exact:boolean,first_word:long,last_word:long,score:double>>")
    return voted.select("doc_id", "n_words", F.when(F.size("diagonals") > 0, merge("diagonals")).otherwise(F.array()).alias("spans"))


def merge_diagonals(found, about: list[tuple[str, bool, int]], min_score: float, max_shift: int) -> list[tuple]:
    """Spans of one text from its diagonals ``(template, diagonal, votes, low, high)``."""
    by_template = defaultdict(list)
    for template, diagonal, votes, low, high in found:
        by_template[template].append((diagonal, votes, low, high))
    spans = []
    for template, lines in by_template.items():
        label, exact, n_words = about[template]
        runs = n_words - _K + 1
        group: list[tuple] = []
        for line in [*sorted(lines), None]:
            if group and (line is None or exact or line[0] - group[-1][0] > max_shift):
                score = min(1.0, sum(x[1] for x in group) / runs)
                if score >= (1.0 if exact else min_score):
                    first, last = min(d + low for d, _, low, _ in group), max(d + high for d, _, _, high in group) + _K - 1
                    spans.append((label, exact, first, last, score))
                group = []
            if line is not None:
                group.append(line)
    return sorted(spans, key=lambda s: (s[2], s[3], s[0], s[1]))
