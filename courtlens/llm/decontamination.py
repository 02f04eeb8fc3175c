"""Benchmark passages inside documents, found by a random-walk embedding.

A random walk (Chakraborty, Goldenberg and Koucky) reads a sequence of words,
emits the word it stands on at every step and moves on or stays as a random bit
of that word decides. Two sequences a few edits apart soon walk in step again,
so edit distance becomes Hamming distance between the emitted words. Sampling a
few steps of the walk as a key (bit-sampling LSH) then finds passages that are
nearly equal. Keys are taken from each word of a benchmark item and of a
document. Independent walks are added until edited copies of the shortest items
are found with the target recall. Where even many walks would miss it, because
very many edits are allowed, every run of words that such a copy must have left
unedited is looked up instead, which misses nothing. Each hit is verified by its
exact edit distance. Items too short for a walk are looked up as a whole.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlens.functions.tasks import ship_with_tasks
from courtlens.llm.memory import freeing
from courtlens.llm.text import hash_runs, hash_words, mix

ship_with_tasks(__name__)

# Share of copies with the most edits allowed that walks must find, for the
# shortest items; longer items are found more often.
TARGET_RECALL = 0.99
MOST_WALKS = 32
# Items and edited copies of each that recall is measured on.
TRIED_ITEMS = 50
TRIED_COPIES = 40
# Steps of a walk, the steps that its key samples, and the least words it starts before.
STEPS = 12
SAMPLED_STEPS = 4
LEAST_WINDOW = 5
LEAST_MOVES = 3
# Shorter items match only word for word and as a whole line.
LEAST_WORDS = 8
# Words of documents whose windows are walked together.
BATCH_WORDS = 200_000
# Edits that a match may have, as a share of the item's words.
MAX_EDITS = 0.2
# Benchmark items compared in one pass over the documents.
BLOCK_ITEMS = 20_000

_RANDOM = np.random.default_rng(7)
_BITS = mix(_RANDOM.integers(1, 1 << 63, (MOST_WALKS, STEPS), dtype=np.uint64)) | np.uint64(1)
# One step from each equal part of the walk, so that samples seldom read the same word.
_PART = STEPS // SAMPLED_STEPS
_SAMPLES = _RANDOM.integers(0, _PART, (MOST_WALKS, SAMPLED_STEPS)) + np.arange(SAMPLED_STEPS) * _PART
_FILTER_BITS = 20
# Letters fold to lower case and ASCII punctuation parts words like white space.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else 32 if c < 48 or 57 < c < 65 or 90 < c < 97 or 122 < c < 128 else c for c in range(256))


def passage_words(text: str | None) -> np.ndarray:
    """Hashes of a text's words without regard to case and ASCII punctuation."""
    return hash_words((text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split())


def line_spans(text: str) -> set[tuple[int, int]]:
    """First and end word of every line that has words."""
    ends = np.cumsum([0, *(len(passage_words(line)) for line in text.split("\n"))]).tolist()
    return {(a, b) for a, b in zip(ends, ends[1:]) if a < b}


def window_keys(words: np.ndarray, walk: int) -> np.ndarray:
    """The key of a walk from each of ``words``. Walks that leave the text read zeros.

    A walk that hardly moves would match every place of a frequent word; its key is 0.
    """
    padded = np.concatenate([words, np.zeros(STEPS, np.uint64)])
    moves = [((padded * bit) >> np.uint64(63)).astype(np.int64) for bit in _BITS[walk]]
    at, keys = np.arange(len(words)), np.full(len(words), walk, np.uint64)
    samples = _SAMPLES[walk].tolist()
    for step in range(samples[-1] + 1):
        if step in samples:
            keys = mix(keys ^ padded[at])
        at = at + moves[step][at]
    keys[at - np.arange(len(words)) < LEAST_MOVES] = 0
    return keys


def whole_keys(words: np.ndarray, size: int) -> np.ndarray:
    """The key of every run of ``size`` words."""
    return mix(hash_runs(words, size) + np.uint64(size))


def edit_words(words: np.ndarray, edits: int, rng: np.random.Generator) -> np.ndarray:
    """``words`` with ``edits`` of them replaced."""
    out = words.copy()
    at = rng.permutation(len(words))[:edits]
    out[at] = rng.integers(1, 1 << 63, len(at), np.uint64)
    return out


def count_walks(items: list[np.ndarray], max_edits: float) -> int | None:
    """Walks that find edited copies of the shortest of ``items`` with the target recall; None if too few do."""
    tried = sorted((w for w in items if len(w) >= LEAST_WORDS), key=lambda w: (len(w), w.tolist()))[:TRIED_ITEMS]
    rng = np.random.default_rng(3)
    # Other words follow a copy in a document, as they do here.
    copies = [
        (item, np.concatenate([edit_words(item, int(max_edits * len(item)), rng), rng.integers(1, 1 << 63, STEPS, np.uint64)]))
        for item in tried
        for _ in range(TRIED_COPIES)
    ]
    missed = copies
    for walk in range(MOST_WALKS + 1):
        # Real edits can be harder than these, so a quarter of the misses is aimed at.
        if len(missed) <= (1 - TARGET_RECALL) / 4 * len(copies):
            return max(1, walk)
        if walk == MOST_WALKS:
            break
        missed = [
            (item, copy)
            for item, copy in missed
            if not set(window_keys(item, walk)[: 1 - LEAST_WINDOW].tolist()) & set(window_keys(copy, walk).tolist()) - {0}
        ]
    return None


def unedited_run(n_words: int, max_edits: float) -> int:
    """Words in a row that every copy of an item keeps, however its edits are spread."""
    edits = int(max_edits * n_words)
    return max(1, (n_words - edits) // (edits + 1))


def best_match(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Fewest word edits that turn ``item`` into some part of ``text``: (edits, start, end)."""
    n = len(text)
    costs, starts = np.zeros(n + 1, np.int64), np.arange(n + 1)
    for word in item:
        # Replace or keep the word, or drop it; then insert text words from the left.
        through, drop = costs[:-1] + (text != word), costs[1:] + 1
        cost = np.concatenate([[costs[0] + 1], np.minimum(through, drop)])
        origin = np.concatenate([[0], np.where(through <= drop, starts[:-1], starts[1:])])
        lifted = cost - np.arange(n + 1)
        lowest = np.minimum.accumulate(lifted)
        source = np.maximum.accumulate(np.where(lifted == lowest, np.arange(n + 1), 0))
        costs, starts = lowest + np.arange(n + 1), origin[source]
    end = int(costs.argmin())
    return int(costs[end]), int(starts[end]), end


class _Items:
    """Keys of benchmark items with a small bit table in front of them."""

    def __init__(self, items: list[tuple[object, str]], n_walks: int | None, max_edits: float = MAX_EDITS) -> None:
        self.ids, self.words = [i for i, _ in items], [passage_words(t) for _, t in items]
        self.distinct = [set(w.tolist()) for w in self.words]
        self.n_walks = n_walks if n_walks and any(len(w) >= LEAST_WORDS for w in self.words) else 0
        self.windows: dict[int, set[tuple[int, int]]] = defaultdict(set)
        # A walk can leave an item of up to STEPS words, so these are also looked up as a whole.
        lengths = {len(w) for w in self.words if 0 < len(w) <= STEPS}
        for number, words in enumerate(self.words):
            if 0 < len(words) <= STEPS:
                self.windows[int(whole_keys(words, len(words))[0])].add((number, 0))
            if len(words) >= LEAST_WORDS:
                if n_walks is None:
                    run = unedited_run(len(words), max_edits)
                    lengths.add(run)
                    for start, key in enumerate(whole_keys(words, run).tolist()):
                        self.windows[key].add((number, start))
                for walk in range(self.n_walks):
                    for start, key in enumerate(window_keys(words, walk)[: 1 - LEAST_WINDOW].tolist()):
                        if key:
                            self.windows[key].add((number, start))
        self.whole_lengths = sorted(lengths)
        self.present = np.zeros(1 << _FILTER_BITS, bool)
        if self.windows:
            self.present[np.fromiter(self.windows, np.uint64) >> np.uint64(64 - _FILTER_BITS)] = True

    def matches(self, texts: list[str | None], max_edits: float) -> Iterator[tuple]:
        """(position in ``texts``, item id, first word, end word, edits) of every match."""
        group, size = [], 0
        for position, text in enumerate(texts):
            words = passage_words(text)
            if len(words):
                group.append((position, words, text))
                size += len(words)
            if size > BATCH_WORDS:
                yield from self._search(group, max_edits)
                group, size = [], 0
        yield from self._search(group, max_edits)

    def _search(self, group: list[tuple[int, np.ndarray, str]], max_edits: float) -> Iterator[tuple]:
        if not group or not self.windows:
            return
        # Zeros between the documents keep a walk from reading the next one.
        gap = np.zeros(STEPS, np.uint64)
        joined = np.concatenate([part for _, words, _ in group for part in (words, gap)])
        lengths = np.array([len(words) for _, words, _ in group])
        bases = np.concatenate([[0], np.cumsum(lengths + len(gap))[:-1]])
        guesses = set()
        walked = (window_keys(joined, walk) for walk in range(self.n_walks))
        for keys in chain(walked, (whole_keys(joined, n) for n in self.whole_lengths)):
            for i in np.flatnonzero(self.present[keys >> np.uint64(64 - _FILTER_BITS)]).tolist():
                for number, start in self.windows.get(int(keys[i]), ()):
                    of = int(np.searchsorted(bases, i, side="right")) - 1
                    guesses.add((of, number, i - int(bases[of]) - start))
        done: dict[tuple[int, int], int] = {}
        lines: dict[int, set[tuple[int, int]]] = {}
        for of, number, at in sorted(guesses):
            (position, words, text), item = group[of], self.words[number]
            allowed = int(max_edits * len(item)) if len(item) >= LEAST_WORDS else 0
            if at < done.get((of, number), at):
                continue
            if at >= 0 and np.array_equal(words[at : at + len(item)], item):
                if len(item) < LEAST_WORDS:
                    if of not in lines:
                        lines[of] = line_spans(text)
                    if (at, at + len(item)) not in lines[of]:
                        continue
                yield position, self.ids[number], at, at + len(item), 0
                done[of, number] = at + len(item) - allowed
                continue
            if len(item) < LEAST_WORDS:
                continue
            low = max(0, at - allowed - 1)
            region = words[low : at + len(item) + allowed + 1]
            # Every word of the item that the region lacks costs an edit.
            if len(self.distinct[number].difference(region.tolist())) > allowed:
                continue
            edits, first, end = best_match(item, region)
            if edits <= allowed:
                yield position, self.ids[number], low + first, low + end, edits
                done[of, number] = low + end - allowed


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edits: float = MAX_EDITS,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Every place where a document holds a benchmark item: (id, item_id, first_word, end_word, edits).

    A match has at most ``max_edits`` times the item's words in word edits.
    Items of fewer than eight words could be anyone's words: they match only
    word for word and where they fill a whole line. Null and empty
    items match nothing, null and empty texts hold nothing. Exact copies are
    always found, copies with the most edits with ``TARGET_RECALL``.
    Repeated items give repeated rows. The benchmark is compared in blocks of
    ``BLOCK_ITEMS`` items, each a pass over the documents, so that what a task
    holds stays bounded for benchmarks of any size.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("text"))
    types = [f.dataType.simpleString() for f in (source.schema["id"], items.schema["item_id"])]
    schema = f"id {types[0]}, item_id {types[1]}, first_word int, end_word int, edits int"
    found = None
    for shared in _item_blocks(items, max_edits):

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            known = _Items(*shared.value)
            for batch in batches:
                ids = batch["id"].tolist()
                rows = [(ids[at], *match) for at, *match in known.matches(batch["text"].tolist(), max_edits)]
                yield pd.DataFrame(rows, columns=["id", "item_id", "first_word", "end_word", "edits"])

        leaks = source.mapInPandas(freeing(search), schema)
        found = leaks if found is None else found.unionByName(leaks)
    return found.withColumnRenamed("id", id_col)


def _item_blocks(items: DataFrame, max_edits: float) -> Iterator[Broadcast]:
    """Broadcast items and number of walks of each block of the benchmark (one at least)."""
    items = items.where("text is not null")
    n_blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    for block in range(n_blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block)
        rows = [(r["item_id"], r["text"]) for r in part.collect()]
        n_walks = count_walks([passage_words(text) for _, text in rows], max_edits)
        yield items.sparkSession.sparkContext.broadcast((rows, n_walks, max_edits))


def keep_clean(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edits: float = MAX_EDITS,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, all columns unchanged.

    Items match as in :func:`find_leaks`. Each row is judged by its own text, so
    null and repeated ids make no difference and no text moves between tasks.
    """
    items = benchmark.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("text"))
    for shared in _item_blocks(items, max_edits):
        docs = docs.where(_clean_texts(shared, max_edits)(F.col(text_col)))
    return docs


def _clean_texts(shared: Broadcast, max_edits: float) -> Callable[[Column], Column]:
    """Tells texts that hold none of the shared items."""

    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = _Items(*shared.value)
        for texts in batches:
            clean = np.ones(len(texts), bool)
            clean[[at for at, *_ in known.matches(texts.tolist(), max_edits)]] = False
            yield pd.Series(clean)

    def is_clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return freeing(judge)(batches)

    return F.pandas_udf(is_clean, "boolean")
