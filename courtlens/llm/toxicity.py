"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary text.
The toxic one holds the stretches of toxic text whose letter sequences are more
common there than chance explains, whole words or parts of them. A window that
compresses much better with the toxic dictionary speaks like the toxic texts
did. Windows are single words, since most then repeat and need compressing only
once. Thresholds for the compressed lengths, and the probability that goes with
a number of toxic windows, are calibrated on the labelled sample.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlens.functions.tasks import ship_with_tasks
from courtlens.llm.sampling import labelled_sample, sample_by_key
from courtlens.llm.text import hash_runs, hash_words

ship_with_tasks(__name__)

# Labelled texts of each class that training sees.
TEXTS_PER_CLASS = 2000
DICTIONARY_BYTES = 4096
# Letters of the sequences that are compared between toxic and ordinary texts.
SEQUENCE = 5
# Sequences that may enter the toxic dictionary by chance, on average.
CHANCE_FINDS = 0.1
MOST_HITS = 6
CACHED_WINDOWS = 500_000
# ASCII letters fold to lower case; other ASCII but apostrophes parts words.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 or c == 39 else 32 for c in range(256))


def cut_windows(text: str | None) -> list[bytes]:
    """The words of a text, each a window."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


@dataclass
class ToxicityModel:
    """Two dictionaries, two thresholds, and a probability for 0, 1, 2, ... toxic windows.

    A window is toxic if the toxic dictionary shrinks it to ``most_cost`` bytes
    and saves ``least_gain`` bytes for each of its bytes over the ordinary one.
    """

    toxic: bytes
    ordinary: bytes
    most_cost: int
    least_gain: float
    probabilities: list[float]

    def __post_init__(self) -> None:
        self._compressors = None
        self._known: dict[bytes, bool] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_compressors": None, "_known": {}}

    def lengths(self, window: bytes) -> tuple[int, int]:
        """Compressed bytes of a window with the toxic and the ordinary dictionary."""
        if self._compressors is None:
            # A thorough search: the best match, not just the first, tells how alike a window is.
            options = zstandard.ZstdCompressionParameters(
                window_log=15, hash_log=14, chain_log=14, search_log=9, min_match=4, strategy=zstandard.STRATEGY_LAZY2,
                write_content_size=0, write_checksum=0, write_dict_id=0,
            )
            self._compressors = [
                zstandard.ZstdCompressor(
                    dict_data=zstandard.ZstdCompressionDict(_widen(d), dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                    compression_params=options,
                )
                for d in (self.toxic, self.ordinary)
            ]
        data = _widen(b" " + window + b" ")
        toxic, ordinary = self._compressors
        return len(toxic.compress(data)), len(ordinary.compress(data))

    def is_toxic(self, window: bytes) -> bool:
        found = self._known.get(window)
        if found is None:
            if len(self._known) > CACHED_WINDOWS:
                self._known.clear()
            cost, other = self.lengths(window)
            found = self._known[window] = cost <= self.most_cost and other - cost >= self.least_gain * len(window)
        return found

    def score(self, text: str | None) -> float:
        """Probability that ``text`` is labelled toxic."""
        hits = sum(map(self.is_toxic, set(cut_windows(text))))
        return self.probabilities[min(hits, MOST_HITS)]


def _widen(data: bytes) -> bytes:
    """Every byte twice, since zstandard finds no match in words of a few bytes."""
    return np.repeat(np.frombuffer(data, np.uint8), 2).tobytes()


def _ordinary_dictionary(samples: list[bytes]) -> bytes:
    """Content of a trained dictionary; text too scarce to train on serves as it is."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b" ".join(samples)[-DICTIONARY_BYTES:] or b" "


def _toxic_dictionary(toxic: list[set[bytes]], ordinary: list[set[bytes]]) -> bytes:
    """The stretches of toxic texts that tell them from ordinary ones, the most frequent last.

    A letter sequence is telling if so many of the texts that hold it are toxic
    that fewer than ``CHANCE_FINDS`` such sequences are expected by chance
    (Chernoff's bound). Telling sequences that overlap make up a stretch.
    """
    sequences = {w: _sequences(w) for text in [*toxic, *ordinary] for w in text}
    held = [Counter(s for text in texts for s in set().union(*map(sequences.get, text))) for texts in (toxic, ordinary)]
    share = len(toxic) / (len(toxic) + len(ordinary))
    limit = np.log(max(1, len(held[0])) / CHANCE_FINDS)
    telling = set()
    for sequence, n in held[0].items():
        other = held[1][sequence]
        part = n / (n + other)
        surprise = n * np.log(part / share) + (other * np.log((1 - part) / (1 - share)) if other else 0)
        if part > share and surprise > limit:
            telling.add(sequence)
    stretches: Counter = Counter()
    for word, n in Counter(w for text in toxic for w in text).items():
        *runs, spaced = sequences[word]
        if spaced in telling:
            stretches[spaced] += n
            continue
        marked = "".join("x" if run in telling else " " for run in runs)
        for found in re.finditer("x+", marked):
            stretches[spaced[found.start() : found.end() + SEQUENCE - 1]] += n
    content = b""
    for stretch, _ in sorted(stretches.items(), key=lambda item: (-item[1], item[0])):
        if stretch not in content and len(content) + len(stretch) <= DICTIONARY_BYTES:
            content = stretch + content
    return content or b" "


def _sequences(word: bytes) -> list[bytes]:
    """All runs of ``SEQUENCE`` bytes of a word between two spaces, and the whole of it."""
    spaced = b" " + word + b" "
    return [*(spaced[at : at + SEQUENCE] for at in range(len(spaced) - SEQUENCE + 1)), spaced]


def fit_toxicity(texts: list[str], labels: list[int], class_sizes: tuple[int, int]) -> ToxicityModel:
    """Train both dictionaries and calibrate thresholds; ``class_sizes`` are the labels' true counts."""
    docs, families, seen = [], ([], []), set()
    for text, label in zip(texts, labels, strict=True):
        words = cut_windows(text)
        docs.append(set(words))
        # Near copies would make the words of one text look typical: one of each
        # family, told by the lowest hash of its word runs, is counted.
        runs = hash_runs(hash_words(words), 4)
        family = int(runs.min()) if len(runs) else tuple(words)
        if family not in seen:
            seen.add(family)
            families[label].append(docs[-1])
    toxic = _toxic_dictionary(families[1], families[0]) if all(families) else b" "
    ordinary = [b" ".join(cut_windows(text)) for text, label in zip(texts, labels, strict=True) if not label]
    model = ToxicityModel(toxic, _ordinary_dictionary(ordinary), 0, 0, [])

    vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for d in docs for w in d))}
    lengths = np.array([model.lengths(w) for w in vocabulary] or [(0, 0)])
    sizes_in_bytes = np.array([len(w) for w in vocabulary] or [1])
    flat = np.array([vocabulary[w] for d in docs for w in d], dtype=np.int64)
    owner = np.repeat(np.arange(len(docs)), [len(d) for d in docs])
    y = np.array(labels, dtype=bool)
    weights = np.where(y, class_sizes[1] / max(1, y.sum()), class_sizes[0] / max(1, (~y).sum()))
    best = -np.inf
    for cost in np.unique(lengths[:, 0])[:12].tolist():
        for gain in (0.2, 0.3, 0.4, 0.5, 0.6, 0.8):
            hit = (lengths[:, 0] <= cost) & (lengths[:, 1] - lengths[:, 0] >= gain * sizes_in_bytes)
            hits = np.minimum(np.bincount(owner[hit[flat]], minlength=len(docs)), MOST_HITS)
            positive = np.bincount(hits, weights * y, MOST_HITS + 1)
            total = np.bincount(hits, weights, MOST_HITS + 1)
            prior = class_sizes[1] / max(1, sum(class_sizes))
            rates = np.maximum.accumulate((positive + prior) / (total + 1))
            chance = np.clip(np.where(y, rates[hits], 1 - rates[hits]), 1e-9, 1)
            if (likelihood := float((weights * np.log(chance)).sum())) > best:
                best = likelihood
                model.most_cost, model.least_gain, model.probabilities = cost, gain, rates.tolist()
    return model


def train_toxicity_model(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "toxic",
    labels: DataFrame | None = None,
    id_col: str = "doc_id",
) -> ToxicityModel | None:
    """Fit on about ``TEXTS_PER_CLASS`` texts of each label (1 toxic, 0 not).

    The labels are a column of ``docs`` or of ``labels``, which ``id_col`` links
    to ``docs``. Rows whose text or label is null are left out. Without both
    labels there is no model.
    """
    text, label = F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")
    if labels is None:
        rows = docs.select(text, label).where("text is not null and label in (0, 1)")
        sample, counts = labelled_sample(rows, "label", TEXTS_PER_CLASS)
    else:
        texts = docs.select(F.col(id_col).alias("id"), text).where("text is not null")
        known = labels.select(F.col(id_col).alias("id"), label)
        sample, counts = sample_by_key(texts, known, "id", "text", "label", (0, 1), TEXTS_PER_CLASS)
    if len(counts) < 2:
        return None
    sample.sort(key=lambda r: (r["label"], r["text"]))
    return fit_toxicity([r["text"] for r in sample], [r["label"] for r in sample], (counts[0], counts[1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The toxicity of every whole text: (id, score between 0 and 1).

    Null and empty texts get the score of texts without a toxic window. Without
    a model every score is 0.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = [0.0 if model is None else model.score(text) for text in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "score": np.array(scores, dtype=float)})

    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInPandas(score, f"id {id_type}, score double").withColumnRenamed("id", id_col)
