"""Text quality by kernel ridge regression over statistics of the whole text.

Statistics such as the share of repeated words or of symbols describe a text.
Random Fourier features approximate a Gaussian kernel over them, which lets a
linear model draw curved borders. The model is fitted by its normal equations:
every task sums its rows' share, so training takes one pass over all labelled
rows, whatever their number. Isotonic regression then turns raw scores into the
share of good texts, using scores from models that did not see the text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlens.functions.tasks import ship_with_tasks
from courtlens.llm.sums import sum_over_tasks

ship_with_tasks(__name__)

N_FEATURES = 192
# Distance between standardised statistics at which texts stop being alike.
KERNEL_WIDTH = 6.0
RIDGE = 1e-4
# Scores for calibration come from models fitted to the other folds.
FOLDS = 4
SCORE_BINS = 512
_SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,;:'\"!?-()")
_UPPER, _DIGITS, _STOPS = bytes(range(65, 91)), bytes(range(48, 58)), b".!?"
_LETTERS = bytes(c for c in range(256) if c > 127 or chr(c).isalpha())
_SENTENCE = re.compile(rb"[.!?]\s+")


def text_statistics(text: str | None) -> list[float]:
    """Statistics of a whole text; null and empty texts have the same ones."""
    data = (text or "").encode("utf-8", "surrogatepass")
    size, words = max(1, len(data)), data.split()
    n = max(1, len(words))
    folded = data.lower().split()
    distinct = set(folded)
    lines = data.split(b"\n")
    # Compressed piece by piece, so that a text's length does not decide how well it repeats.
    pieces = [data[at : at + 1024] for at in range(0, len(data), 1024)]

    def share(chars: bytes) -> float:
        return (len(data) - len(data.translate(None, chars))) / size

    return [
        np.log1p(len(data)),
        np.log1p(len(words)),
        len(data) / n,
        share(_LETTERS),
        share(_UPPER),
        share(_DIGITS),
        share(_SYMBOLS),
        share(_STOPS),
        share(b"!"),
        len(distinct) / n**0.75,
        sum(a == b for a, b in zip(folded, folded[1:])) / n,
        len(set(zip(folded, folded[1:]))) / n,
        max(map(len, distinct), default=0) / 50,
        len(set(lines)) / len(lines),
        np.log1p(len(words) / len(lines)),
        np.log1p(len(words) / (1 + len(_SENTENCE.findall(data)))),
        sum(len(zlib.compress(p, 1)) for p in pieces) / max(1, sum(map(len, pieces))),
        sum(not w[-1:].isalnum() and w[-1] < 128 for w in words) / n,
    ]


N_STATISTICS = len(text_statistics(None))


def describe_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, statistics) of every whole text."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "statistics": [text_statistics(t) for t in batch["text"]]})

    id_type = source.schema["id"].dataType.simpleString()
    described = source.mapInPandas(describe, f"id {id_type}, statistics array<double>")
    return described.withColumnRenamed("id", id_col)


@dataclass
class QualityModel:
    """Kernel features of standardised statistics, their weights, and the calibrated curve."""

    mean: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features, whose products approximate the kernel, and a constant."""
        z = np.clip((statistics - self.mean) / self.spread, -8, 8)
        waves = np.cos(z @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(z), 1))])

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Probability that a text with these statistics is good."""
        return np.interp(self.features(statistics) @ self.weights, self.raw, self.calibrated)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The rising sequence nearest to ``values`` in weighted squares: neighbours that fall are pooled."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights, strict=True):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            (a, wa, na), (b, wb, nb) = pools[-2:]
            pools[-2:] = [[(a * wa + b * wb) / (wa + wb), wa + wb, na + nb]]
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def fit_quality(labelled: DataFrame, label_col: str = "quality", seed: int = 1) -> QualityModel | None:
    """Fit on all rows of (statistics, label); label 1 marks good texts, 0 bad ones.

    Rows with a null or other label are left out. Without rows there is no model.
    """
    rows = labelled.select("statistics", F.col(label_col).cast("double").alias("label")).where("label in (0, 1)")
    # Texts with the same statistics share a fold, so copies never judge each other.
    rows = rows.withColumn("fold", F.pmod(F.xxhash64("statistics"), F.lit(FOLDS)))

    def moments(batch: pd.DataFrame) -> np.ndarray:
        s = np.stack(batch["statistics"])
        return np.concatenate([s.sum(axis=0), (s * s).sum(axis=0), [len(s)]])

    sums = sum_over_tasks(rows, moments, (2 * N_STATISTICS + 1,))
    n = sums[-1]
    if not n:
        return None
    mean, square = sums[:-1].reshape(2, -1) / n
    deviation = np.sqrt(np.maximum(square - mean * mean, 0))
    rng = np.random.default_rng(seed)
    model = QualityModel(
        mean,
        np.where(deviation > 1e-6, deviation, 1.0),
        rng.normal(size=(N_STATISTICS, N_FEATURES)) / KERNEL_WIDTH,
        rng.uniform(0, 2 * np.pi, N_FEATURES),
        *np.zeros((3, 1)),
    )
    size = N_FEATURES + 1

    def equations(batch: pd.DataFrame) -> np.ndarray:
        total = np.zeros((FOLDS, size + 1, size))
        x, y, fold = model.features(np.stack(batch["statistics"])), batch["label"].to_numpy(), batch["fold"].to_numpy()
        for f in range(FOLDS):
            own = x[fold == f]
            total[f, :size] = own.T @ own
            total[f, size] = y[fold == f] @ own
        return total

    by_fold = sum_over_tasks(rows, equations, (FOLDS, size + 1, size))
    ridge = RIDGE * np.diag(np.append(np.ones(N_FEATURES), 0))

    def solve(total: np.ndarray) -> np.ndarray:
        # The last feature counts rows, so the penalty keeps its meaning at any size.
        rows_seen = max(total[size - 1, size - 1], 1)
        return np.linalg.lstsq(total[:size] / rows_seen + ridge, total[size] / rows_seen, rcond=None)[0]

    everything = by_fold.sum(axis=0)
    model.weights = solve(everything)
    others = np.stack([solve(everything - own) for own in by_fold], axis=1)

    def outcomes(batch: pd.DataFrame) -> np.ndarray:
        raw = model.features(np.stack(batch["statistics"])) @ others
        own = raw[np.arange(len(raw)), batch["fold"].to_numpy()]
        place = np.clip((own + 0.5) * SCORE_BINS / 2, 0, SCORE_BINS - 1).astype(int)
        return np.stack([np.bincount(place, w, SCORE_BINS) for w in (None, batch["label"].to_numpy())])

    seen, good = sum_over_tasks(rows, outcomes, (2, SCORE_BINS))
    used = seen > 0
    model.raw = ((np.arange(SCORE_BINS) + 0.5) * 2 / SCORE_BINS - 0.5)[used]
    model.calibrated = np.clip(isotonic(good[used] / seen[used], seen[used]), 0, 1)
    return model


def score_quality(described: DataFrame, model: QualityModel | None) -> DataFrame:
    """``described`` with a score between 0 and 1 (higher: better text) in place of its statistics.

    Null and empty texts are scored by their statistics like all others.
    Without a model every score is 0.
    """

    @F.pandas_udf("double")
    def score(statistics: pd.Series) -> pd.Series:
        if model is None or not len(statistics):
            return pd.Series(np.zeros(len(statistics)))
        return pd.Series(model.score(np.stack(statistics)))

    return described.withColumn("score", score("statistics")).drop("statistics")
