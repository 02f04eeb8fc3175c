"""The quality classifier on held-out texts. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from courtlens.llm import quality
from courtlens.llm.sums import sum_over_tasks

RNG = random.Random(4)
WORDS = ["".join(RNG.choice("abcdefghij") for _ in range(RNG.randint(2, 9))) for _ in range(300)]


def made_text(good):
    picked = [RNG.choice(WORDS) for _ in range(RNG.randint(20, 200))]
    if good:
        return ". ".join(" ".join(picked[i : i + 9]).capitalize() for i in range(0, len(picked), 9))
    return RNG.choice([" ".join(picked[:3] * 20), " ".join(w.upper() + "!!" for w in picked), " | ".join(picked)])


def test_held_out_texts_are_told_apart(spark):
    rows = [(i, made_text(i % 4 > 0), int(i % 4 > 0)) for i in range(600)]
    docs = spark.createDataFrame([*rows, (600, None, None), (601, "", 1)], "doc_id long, text string, quality int")
    described = quality.describe_texts(docs).join(docs.select("doc_id", "quality"), "doc_id").persist()
    model = quality.fit_quality(described.where("doc_id % 3 > 0"))
    scored = quality.score_quality(described, model)
    assert scored.columns == ["doc_id", "quality", "score"]
    scores = {r.doc_id: r.score for r in scored.collect()}
    held_out = [(label, scores[i]) for i, _, label in rows if i % 3 == 0]
    assert np.mean([(score >= 0.5) == label for label, score in held_out]) > 0.97
    assert scores[600] == scores[601] and all(0 <= s <= 1 for s in scores.values())


def test_without_labels_every_score_is_zero(spark):
    docs = spark.createDataFrame([(1, "some text"), (None, None)], "doc_id long, text string")
    described = quality.describe_texts(docs)
    assert quality.fit_quality(described.withColumn("quality", F.lit(None))) is None
    assert [r.score for r in quality.score_quality(described, None).collect()] == [0.0, 0.0]


def test_isotonic_equals_the_best_of_all_partitions():
    # The nearest rising sequence takes, at each place, the largest over starts of the smallest mean over ends.
    rng = np.random.default_rng(2)
    values, weights = rng.random(12), rng.integers(1, 5, 12)

    def mean(a, b):
        return np.average(values[a : b + 1], weights=weights[a : b + 1])

    expected = [max(min(mean(a, b) for b in range(i, 12)) for a in range(i + 1)) for i in range(12)]
    assert np.allclose(quality.isotonic(values, weights), expected)


def test_sums_over_tasks(spark):
    rows = spark.range(1000).repartition(7)
    total = sum_over_tasks(rows, lambda b: np.array([len(b), 0, b["id"].sum() * 2**40]), (3,), whole=True)
    assert total.tolist() == [1000, 0, 499500 << 40]
    assert sum_over_tasks(rows.where("id < 0"), lambda b: np.ones(2), (2,)).tolist() == [0, 0]


def test_every_part_of_a_text_counts_for_how_well_it_compresses():
    rng = np.random.default_rng(5)
    varied = bytes(rng.integers(97, 123, 7000, dtype=np.uint8)).decode()
    # Made-up texts that differ only after their first 1024 bytes.
    plain, mixed = quality.text_statistics("a" * 8192), quality.text_statistics("a" * 1192 + varied)
    assert mixed[16] > plain[16] + 0.3
