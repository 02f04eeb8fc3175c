"""Licence notices in documents: a trained paragraph classifier, confirmed by templates.

A logistic regression over word one- and two-grams is trained on the notices
below, shortened at random, against ordinary paragraphs of the corpus. Its
weights form a small table. Paragraphs are scored by joining their n-grams with
that table; a paragraph whose n-grams the model does not know scores the bias
alone, which is always the unknown class, so it needs no join. Notices of other
licences look much like the known ones; the unknown class learns them from known
notices under a changed name. A prediction is confirmed if the paragraph names
the predicted family and shares enough word triplets with one of its notices.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlens.plans.store import cut_lineage

# Usual notices by licence family.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "Distributed under the terms of the Apache License 2.0.",
    ],
    "mit": [
        "Released under the MIT License.",
        "This project is licensed under the MIT License.",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction.',
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "Released under the GNU GPL v3 or later.",
    ],
    "bsd": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "proprietary": [
        "Copyright. All rights reserved.",
        "All rights reserved. No part of this publication may be reproduced or distributed in any form without prior written permission of the publisher.",
    ],
}
UNKNOWN = "unknown"
# What names each family in a text of lower-case words between single spaces.
NAMED_BY = {
    "apache": r"\bapache (software )?license\b",
    "mit": r"\bmit license\b|\bpermission is hereby granted free of charge\b",
    "gpl": r"\bgnu general public\b|\bgnu gpl\b",
    "bsd": r"\bbsd\b|\bredistribution and use in source and binary forms\b",
    "mpl": r"\bmozilla public\b",
    "cc-by": r"\bcc by \d|\battribution \d",
    "cc-by-sa": r"\bby sa\b|\battribution sharealike\b",
    "cc-by-nc": r"\bby nc \d|\battribution noncommercial \d",
    "proprietary": r"\ball rights reserved\b",
}
# The words that another licence replaces by its own name, and those after which it has one more condition.
_NAMES = re.compile(r"\b(apache|mit|gnu|gpl|bsd|mozilla)\b")
_CONDITIONS = re.compile(r"\b(by|sa|nc|attribution|sharealike|noncommercial) (?=\d)")
# Sentences that use the words of licences without granting one.
ORDINARY = [
    "The driver renewed the license of the car.",
    "Please read the terms of the contract and the following conditions.",
    "The general public may use this work free of charge.",
    "Version 2.0 of the software was released under the new name.",
    "The source of the river lies under the apache mountains.",
    "A student of MIT released the new version.",
]
# Corpus paragraphs that training sees, and shortened copies made of each notice.
ORDINARY_PARAGRAPHS = 2000
COPIES = 30
# Share of ordinary training paragraphs that may pass as a licence.
FALSE_SHARE = 0.001
LEAST_OVERLAP = 0.5


def _words(text: Column) -> Column:
    """Lower-case runs of ASCII letters and digits."""
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")


def _plain_words(text: str) -> list[str]:
    return "".join(c if c.isascii() and c.isalnum() else " " for c in text.lower()).split()


def _grams(words: list[str], n: int) -> list[str]:
    return [" ".join(words[i : i + n]) for i in range(len(words) - n + 1)]


def train_classifier(ordinary: list[str], seed: int = 3) -> tuple[list[str], list[str], np.ndarray, np.ndarray, float]:
    """(families, n-grams, weights, bias, least probability) of the regression.

    The last family is the unknown class. The least probability is the lowest
    that keeps ``FALSE_SHARE`` of ordinary paragraphs from passing.
    """
    rng = np.random.default_rng(seed)
    families = [*NOTICES, UNKNOWN]
    rows, labels = [], []
    for label, family in enumerate(NOTICES):
        for notice in NOTICES[family]:
            words = _plain_words(notice)
            for copy in range(COPIES):
                # Later copies lose words and sentence ends, as notices in the wild do.
                keep = rng.random(len(words)) > 0.15 * (copy > 0)
                text = " ".join(w for w, k in zip(words, keep, strict=True) if k)
                # A copy that lost the family's name could be any licence.
                if re.search(NAMED_BY[family], text):
                    rows.append(text.split())
                    labels.append(label)
    known = {g for r in rows for n in (1, 2) for g in _grams(r, n)}
    for row in rows.copy():
        text = " ".join(row)
        renamed = _NAMES.sub("*", _CONDITIONS.sub(r"\1 * ", text))
        if renamed != text:
            rows.append(renamed.split())
            labels.append(len(families) - 1)
    for text in ordinary + ORDINARY * COPIES:
        rows.append(_plain_words(text))
        labels.append(len(families) - 1)
    frequent = Counter(g for r in rows for n in (1, 2) for g in set(_grams(r, n)) if g in known)
    grams = sorted(g for g, c in frequent.items() if c >= 3)
    index = {g: i for i, g in enumerate(grams)}
    x = np.zeros((len(rows), len(grams)), np.float32)
    for i, row in enumerate(rows):
        for n in (1, 2):
            for g in _grams(row, n):
                if g in index:
                    x[i, index[g]] = 1
    y = np.eye(len(families), dtype=np.float32)[labels]
    weights, bias = np.zeros((len(grams), len(families)), np.float32), np.zeros(len(families), np.float32)
    for _ in range(300):
        scores = x @ weights + bias
        p = np.exp(scores - scores.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        weights -= 2.0 * (x.T @ (p - y) / len(x) + 1e-4 * weights)
        bias -= 2.0 * (p - y).mean(axis=0)
    false = np.sort(p[y[:, -1] == 1, :-1].max(axis=1))
    least = max(0.5, float(false[int((1 - FALSE_SHARE) * (len(false) - 1))]))
    # A paragraph without any known n-gram must come out as unknown.
    bias[-1] = max(bias[-1], bias[:-1].max() + 1)
    return families, grams, weights, bias, least


def telling_words(grams: list[str], weights: np.ndarray, bias: np.ndarray, ordinary: list[str]) -> list[str]:
    """Words of which a paragraph needs one at least to be taken for a licence.

    Frequent words are left out as long as all n-grams made of such words
    together cannot lift any family over the unknown class.
    """
    lead = np.maximum(weights[:, :-1] - weights[:, -1:], 0)
    gap = bias[-1] - bias[:-1]
    parts = [set(g.split()) for g in grams]
    counts = Counter(w for text in ordinary for w in set(_plain_words(text)))
    words = sorted(set().union(*parts), key=lambda w: (-counts[w], w))
    common: set[str] = set()
    for word in words:
        within = [p <= common | {word} for p in parts]
        if (lead[within].sum(axis=0) < gap).all():
            common.add(word)
    return [w for w in words if w not in common]


def split_paragraphs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, paragraph, body): the lines of every text, numbered from 0."""
    return docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(text_col, "\n")).alias("paragraph", "body"))


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every paragraph that states a licence.

    Returns (id, paragraph, family, probability, overlap, confirmed).
    ``overlap`` is the share of the paragraph's or the notice's word triplets,
    whichever has fewer, that both have; ``confirmed`` says that it reaches
    ``LEAST_OVERLAP`` and that the paragraph names the family. Null and empty texts hold no licence. Rows that share an
    id and a paragraph are told apart by their text; exact copies of a row give
    one result.
    """
    spark = docs.sparkSession
    paragraphs = split_paragraphs(docs, id_col, text_col)
    sample = _ordinary_paragraphs(docs, id_col, text_col)
    families, grams, weights, bias, least = train_classifier(sample)
    model = spark.createDataFrame(
        [(g, [float(v) for v in w]) for g, w in zip(grams, weights, strict=True)], "gram string, weights array<double>"
    )
    evidence = telling_words(grams, weights, bias, sample)
    some = F.arrays_overlap("words", F.array(*map(F.lit, evidence)))
    likely = cut_lineage(
        paragraphs.withColumn("words", _words(F.col("body"))).where(some).select("id", "paragraph", "words").distinct()
    )

    keys = ["id", "paragraph", "words"]
    pairs = F.zip_with("words", F.slice("words", F.lit(2), F.size("words")), lambda a, b: F.concat_ws(" ", a, b))
    both = F.array_distinct(F.concat("words", F.slice(pairs, F.lit(1), F.greatest(F.size("words") - 1, F.lit(0)))))
    sums = [F.sum(F.col("weights")[i]).alias(f"w{i}") for i in range(len(families))]
    scored = (
        likely.withColumn("gram", F.explode(both)).join(F.broadcast(model), "gram").groupBy(*keys).agg(*sums)
    )
    scores = F.array(*[F.col(f"w{i}") + float(b) for i, b in enumerate(bias)])
    total = F.aggregate("scores", F.lit(0.0), lambda s, v: s + F.exp(v - F.array_max("scores")))
    best = F.array_position("scores", F.array_max("scores")).cast("int")
    named = (
        scored.withColumn("scores", scores)
        .select(*keys, F.array(*map(F.lit, families))[best - 1].alias("family"), (1 / total).alias("probability"))
        .where((F.col("family") != UNKNOWN) & (F.col("probability") >= least))
    )

    templates = [
        (family, NAMED_BY[family], [[*dict.fromkeys(_grams(_plain_words(n), 3))] for n in notices])
        for family, notices in NOTICES.items()
    ]
    known = spark.createDataFrame(templates, "family string, named_by string, templates array<array<string>>")
    at = F.sequence(F.lit(1), F.greatest(F.size("words") - 2, F.lit(1)))
    own = F.array_distinct(F.transform(at, lambda i: F.array_join(F.slice("words", i, F.lit(3)), " ")))
    shares = F.transform(
        "templates", lambda t: F.size(F.array_intersect("own", t)) / F.greatest(F.least(F.size("own"), F.size(t)), F.lit(1))
    )
    return (
        named.join(F.broadcast(known), "family")
        .withColumn("own", own)
        .select(
            F.col("id").alias(id_col),
            "paragraph",
            "family",
            "probability",
            F.array_max(shares).alias("overlap"),
            ((F.array_max(shares) >= LEAST_OVERLAP) & F.rlike(F.array_join("words", " "), "named_by")).alias("confirmed"),
        )
    )


def _ordinary_paragraphs(docs: DataFrame, id_col: str, text_col: str) -> list[str]:
    """A bounded sample of corpus paragraphs that do not speak of licences."""
    total = docs.count()
    if not total:
        return []
    share = int(1_000_000 * min(1.0, ORDINARY_PARAGRAPHS / total)) + 1
    drawn = docs.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < share)
    lines = F.split(text_col, "\n")
    one = lines[F.pmod(F.xxhash64(id_col, F.lit(1)), F.size(lines)).cast("int")]
    rows = drawn.where(F.col(text_col).isNotNull()).select(F.substring(one, 1, 2000).alias("body"))
    return sorted(r["body"] for r in rows.where(~F.col("body").rlike("(?i)licen[sc]|copyright|rights reserved")).collect())
