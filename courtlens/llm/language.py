"""Language identification by a small convolutional network over bytes.

Each byte has a learned vector; filters of two, three and four bytes slide over
a fixed-length window, keep their strongest response, and a softmax layer turns
those into language probabilities. Training starts on a bounded sample of labelled
texts; then Spark tasks go on with every window of every labelled text, each
batch of rows from the same start, and the network becomes the mean of theirs.
A text's languages are averaged over all of its windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlens.functions.tasks import ship_with_tasks
from courtlens.llm.memory import freeing
from courtlens.llm.sampling import labelled_sample
from courtlens.llm.sums import sum_over_tasks

ship_with_tasks(__name__)

WINDOW_BYTES = 128
WIDTHS = (2, 3, 4)
FILTERS = 8
VECTOR = 8
# Labelled texts of each language, and windows of each text, that training starts with.
TEXTS_PER_LANGUAGE = 1500
WINDOWS_PER_TEXT = 4
# Share of labelled texts whose score is taken as too low for any language.
REJECTED = 0.001
UNDETERMINED = "und"
# Step size for all labelled texts, and how much more a rare language's texts may count.
RATE = 0.1
MOST_WEIGHT = 10.0
TEXTS_AT_ONCE = 1024
SCORE_BINS = 1000
# Changes of the network are added up as whole numbers, so their order does not matter.
_UNIT = 2.0**-24
_LEARNED = ("tables", "bias", "weights", "offset")
_BLOCK = 512


@dataclass
class LanguageModel:
    """Trained network: filter responses by byte and place, and the output layer."""

    languages: list[str]
    tables: np.ndarray  # (widest filter, 256, all filters)
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray
    # Texts in no learned language score less than this.
    least_score: float = 0.0

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Response of each filter at each place of each row of ``windows`` (bytes, zero padded)."""
        places = windows.shape[1] - len(self.tables) + 1
        response = self.tables[0][windows[:, :places]]
        for shift in range(1, len(self.tables)):
            response += self.tables[shift][windows[:, shift : shift + places]]
        return response

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities of each row of ``windows``."""
        out = np.empty((len(windows), len(self.languages)), np.float32)
        for at in range(0, len(windows), _BLOCK):
            pooled = np.maximum(self.responses(windows[at : at + _BLOCK]).max(axis=1) + self.bias, 0)
            out[at : at + _BLOCK] = _softmax(pooled @ self.weights + self.offset)
        return out

    def learn(self, texts: list[str], labels: np.ndarray, importance: np.ndarray, seed: int = 1) -> np.ndarray:
        """Follow the gradient of every window of ``texts``, in random order.

        ``labels`` are places in ``languages``, ``importance`` weighs each
        language. Returns each text's score from before its windows were learned.
        """
        cut = [cut_windows(text.encode("utf-8", "surrogatepass")) for text in texts]
        n_windows = np.array([len(c) for c in cut])
        windows, owner = np.concatenate(cut), np.repeat(np.arange(len(cut)), n_windows)
        found = np.zeros((len(cut), len(self.languages)))
        shifts, filters = np.arange(len(self.tables)), np.arange(self.tables.shape[2])
        open_places = shifts < np.repeat(WIDTHS, FILTERS)[:, None]
        order = np.random.default_rng(seed).permutation(len(windows))
        for at in range(0, len(order), _BLOCK // 2):
            batch = order[at : at + _BLOCK // 2]
            data, wanted, n = windows[batch], labels[owner[batch]], len(batch)
            response = self.responses(data)
            top = response.argmax(axis=1)
            pooled = np.maximum(np.take_along_axis(response, top[:, None, :], axis=1)[:, 0] + self.bias, 0)
            error = _softmax(pooled @ self.weights + self.offset)
            np.add.at(found, owner[batch], error)
            error[np.arange(n), wanted] -= 1
            error *= (importance[wanted] * RATE / n)[:, None]
            back = (error @ self.weights.T) * (pooled > 0)
            # Only the bytes under each filter's strongest response change it.
            seen = data[np.arange(n)[:, None, None], top[:, :, None] + shifts]
            entries = np.ravel_multi_index((shifts, seen, filters[:, None]), self.tables.shape)
            change = np.bincount(entries.ravel(), (back[:, :, None] * open_places).ravel(), self.tables.size)
            self.tables -= change.reshape(self.tables.shape).astype(np.float32)
            self.bias -= back.sum(axis=0)
            self.weights -= pooled.T @ error
            self.offset -= error.sum(axis=0)
        return found.max(axis=1) / n_windows


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def cut_windows(data: bytes) -> np.ndarray:
    """All of ``data`` as rows of ``WINDOW_BYTES`` bytes; the last is padded with zeros."""
    rows = max(1, -(-len(data) // WINDOW_BYTES))
    return np.frombuffer(data.ljust(rows * WINDOW_BYTES, b"\0"), np.uint8).reshape(rows, WINDOW_BYTES)


def train_network(texts: list[str], labels: list[str], epochs: int = 6, seed: int = 1) -> LanguageModel:
    """Fit the network to labelled texts by Adam on the cross-entropy of their windows."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    rows, wanted = [], []
    for text, label in zip(texts, labels, strict=True):
        windows = cut_windows(text.encode("utf-8", "surrogatepass"))
        for i in rng.permutation(len(windows))[:WINDOWS_PER_TEXT]:
            window = windows[i].copy()
            if rng.random() < 0.25:  # short texts end inside a window
                window[rng.integers(16, WINDOW_BYTES) :] = 0
            rows.append(window)
            wanted.append(languages.index(label))
    x, y = np.array(rows), np.array(wanted)
    widest, n_filters = max(WIDTHS), FILTERS * len(WIDTHS)
    # A filter narrower than the widest has weights for its first places only.
    reach = np.repeat(WIDTHS, FILTERS)
    open_places = (np.arange(widest)[:, None] < reach)[:, None, :]
    p = {
        "vectors": rng.normal(0, 0.5, (256, VECTOR)),
        "filters": rng.normal(0, 0.3, (widest, VECTOR, n_filters)) * open_places,
        "bias": np.zeros(n_filters),
        "weights": rng.normal(0, 0.3, (n_filters, len(languages))),
        "offset": np.zeros(len(languages)),
    }
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in p.items()}
    step, places = 0, WINDOW_BYTES - widest + 1
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(order), 64):
            batch = order[at : at + 64]
            data, n = x[batch], len(batch)
            tables = np.einsum("bv,pvf->pbf", p["vectors"], p["filters"])
            response = sum(tables[s][data[:, s : s + places]] for s in range(widest))
            top = response.argmax(axis=1)
            raw = np.take_along_axis(response, top[:, None, :], axis=1)[:, 0] + p["bias"]
            pooled = np.maximum(raw, 0)
            error = _softmax(pooled @ p["weights"] + p["offset"])
            error[np.arange(n), y[batch]] -= 1
            error /= n
            back = (error @ p["weights"].T) * (raw > 0)
            # Only the bytes under each filter's strongest response get a gradient.
            seen = data[np.arange(n)[:, None, None], top[:, :, None] + np.arange(widest)]
            under = p["vectors"][seen]
            g_filters = np.einsum("nf,nfpv->pvf", back, under) * open_places
            g_vectors = np.zeros_like(p["vectors"])
            np.add.at(g_vectors, seen, np.einsum("nf,pvf->nfpv", back, p["filters"]))
            gradients = {
                "vectors": g_vectors,
                "filters": g_filters,
                "bias": back.sum(axis=0),
                "weights": pooled.T @ error,
                "offset": error.sum(axis=0),
            }
            step += 1
            for k, g in gradients.items():
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p[k] -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    tables = np.einsum("bv,pvf->pbf", p["vectors"], p["filters"]).astype(np.float32)
    return LanguageModel(languages, tables, *(p[k].astype(np.float32) for k in ("bias", "weights", "offset")))


def train_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """Train on all texts, starting with about ``TEXTS_PER_LANGUAGE`` of each language.

    Rows whose text or language is null are left out; without any row there is
    no model.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "text is not null and lang is not null"
    )
    sample, counts = labelled_sample(rows, "lang", TEXTS_PER_LANGUAGE)
    if not sample:
        return None
    sample.sort(key=lambda r: (r["lang"], r["text"]))
    start = train_network([r["text"] for r in sample], [r["lang"] for r in sample])
    return learn_all_texts(rows, start, counts)


def learn_all_texts(rows: DataFrame, start: LanguageModel, counts: dict[str, int]) -> LanguageModel:
    """``start`` after training on every window of every text with a letter of ``rows`` (text, lang).

    Each batch of rows trains its own copy of ``start``; the mean of the copies,
    weighted by their texts, is the new network. ``counts`` says how many rows
    each language has, so that frequent ones do not drown the others.
    """
    place = {language: i for i, language in enumerate(start.languages)}
    usual = sum(counts.values()) / len(counts)
    importance = np.array([min(MOST_WEIGHT, usual / counts[x]) for x in start.languages], np.float32)
    before = np.concatenate([getattr(start, name).ravel() for name in _LEARNED])

    def learn(batch: pd.DataFrame) -> np.ndarray:
        batch = batch[batch["text"].map(has_letter).astype(bool)]
        model = replace(start, **{name: getattr(start, name).copy() for name in _LEARNED})
        scored = np.zeros(SCORE_BINS, np.int64)
        for at in range(0, len(batch), TEXTS_AT_ONCE):
            part = batch.iloc[at : at + TEXTS_AT_ONCE]
            scores = model.learn(part["text"].tolist(), part["lang"].map(place).to_numpy(), importance)
            scored += np.bincount(np.minimum(scores * SCORE_BINS, SCORE_BINS - 1).astype(int), minlength=SCORE_BINS)
        change = np.concatenate([getattr(model, name).ravel() for name in _LEARNED]) - before
        return np.concatenate([np.rint(change.astype(float) * len(batch) / _UNIT).astype(np.int64), scored])

    total = sum_over_tasks(rows, learn, (len(before) + SCORE_BINS,), whole=True)
    change, scored = np.split(total, [len(before)])
    if not scored.any():
        return start
    after, at, learned = before + change * _UNIT / scored.sum(), 0, {}
    for name in _LEARNED:
        old = getattr(start, name)
        learned[name] = after[at : at + old.size].reshape(old.shape).astype(np.float32)
        at += old.size
    # A quarter of the way from a blind guess to what nearly all labelled texts
    # reach: ordinary texts with mixed windows can score well below the others.
    guess = 1 / len(start.languages)
    low = np.searchsorted(scored.cumsum(), REJECTED * scored.sum(), side="right") / SCORE_BINS
    return replace(start, **learned, least_score=guess + (low - guess) / 4)


def has_letter(text: str | None) -> bool:
    """Whether any character of ``text`` is a letter of some script."""
    return any(c.isalpha() for c in text or "")


def predict_languages(texts: Iterable[str | None], model: LanguageModel | None) -> pd.DataFrame:
    """``lang_pred`` and ``score`` of each text, see :func:`identify_languages`."""
    found = []
    for text in texts:
        if model is None or not text or not has_letter(text):
            found.append((UNDETERMINED, 0.0))
            continue
        mean = model.probabilities(cut_windows(text.encode("utf-8", "surrogatepass"))).mean(axis=0)
        found.append((model.languages[int(mean.argmax())], min(1.0, float(mean.max()))))
    return pd.DataFrame(found, columns=["lang_pred", "score"])


def identify_languages(
    docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The language of every whole text: (id, lang_pred, score).

    ``score`` is the language's mean probability over all windows. Texts that
    are null, empty or without a letter are ``und`` with score 0, and so is
    every text if there is no model.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield predict_languages(batch["text"], model).assign(id=batch["id"].to_numpy())

    id_type = source.schema["id"].dataType.simpleString()
    return (
        source.mapInPandas(predict, f"id {id_type}, lang_pred string, score double")
        .withColumnRenamed("id", id_col)
    )


def keep_identified(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is in a learned language, all columns unchanged.

    Texts without a letter go, and so do those whose best language scores less
    than the model's ``least_score``. Without a model every text with a letter
    stays. Each row is judged where it is read, so no text moves between tasks.
    """

    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            if model is None:
                yield texts.map(has_letter).astype(bool)
            else:
                found = predict_languages(texts, model)
                yield (found["lang_pred"] != UNDETERMINED) & (found["score"] >= model.least_score)

    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return freeing(identify)(batches)

    return docs.where(F.pandas_udf(identified, "boolean")(F.col(text_col)))
