"""Packing tokenised documents into as few full sequences as possible.

Minimum bin slack: a bin starts with the longest piece left and a subset-sum
search over the lengths still available finds the fullest way to complete it.
Only the number of pieces of each length matters for that, and there are at
most as many lengths as a sequence has tokens. So the plan is a short list of
patterns, each used many times, whatever the number of documents; pieces then
look up their sequence by length and rank.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtlens.functions.tasks import ship_with_tasks
from courtlens.llm.memory import freeing
from courtlens.plans.store import cut_lineage

ship_with_tasks(__name__)

SEQUENCE_TOKENS = 4096
END_TOKEN = 1
# Words whose tokens a task remembers before it starts over.
CACHED_WORDS = 800_000
TEXTS_AT_ONCE = 256
# A character that is one token wherever it stands alone.
MARK = b"|"
# Looks for the mark first and for the letter before it second, which is faster.
_MARK_AFTER_WORD = re.compile(rb"([.,])(?<=[A-Za-z].)(?=[\x20\x09-\x0D]|$)")
# Pieces of one length that are ranked by one task.
RANKED_PIECES = 1_000_000


class WordTokens(dict):
    """Token ids of words as little-endian 32-bit bytes, encoded on first use.

    The tokenizer drops white space and never joins characters across it, so a
    text's ids are those of its words one after the other.
    """

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        # Strings such as <|endoftext|> inside a document are ordinary text.
        self._tokenizer.encode_special_tokens = True
        (self._mark,) = self._tokenizer.encode(MARK.decode(), add_special_tokens=False).ids
        suffix, vocabulary = getattr(self._tokenizer.model, "end_of_word_suffix", None), self._tokenizer.get_vocab()
        # Which tokens only stand at the end of a word; none if the tokenizer does not tell.
        self._closing = np.zeros(max(vocabulary.values()) + 1, bool)
        self._closing[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def learn(self, words: set[bytes]) -> None:
        """Encode those of ``words`` that are not known yet, all at once."""
        if len(self) > CACHED_WORDS:
            self.clear()
        # One long text is encoded faster than many short ones, so its tokens must be parted again.
        letters, plain, marked = [], [], []
        for word in words:
            if word not in self:
                text = word.decode("utf-8", "replace")
                kind = letters if text.lower().isalpha() else marked if MARK in word else plain
                kind.append(word)
        # Words of letters alone end with the only token that closes a word; others need marks between them.
        ids = self._ids(b" ".join(letters))
        ends = np.flatnonzero(self._closing[ids]) + 1
        if len(ends) == len(letters):
            self._keep(letters, ids, [0, *ends][:-1], ends)
        else:
            plain += letters
        if plain:
            ids = self._ids((b" " + MARK + b" ").join(plain))
            marks = np.flatnonzero(ids == self._mark)
            self._keep(plain, ids, [0, *(marks + 1)], [*marks, len(ids)])
        for word in marked:
            self[word] = self._ids(word).tobytes()

    def _ids(self, text: bytes) -> np.ndarray:
        # The fast way leaves out where in the text each token stands.
        (found,) = self._tokenizer.encode_batch_fast([text.decode("utf-8", "replace")], add_special_tokens=False)
        return np.array(found.ids, dtype="<u4")

    def _keep(self, words: list[bytes], ids: np.ndarray, starts: Iterable[int], ends: Iterable[int]) -> None:
        """Remember that each word's tokens are those of ``ids`` from its start to its end."""
        data, bounds = ids.tobytes(), 4 * np.array([starts, ends], dtype=np.int64).reshape(2, -1)
        for word, start, end in zip(words, *bounds.tolist(), strict=True):
            self[word] = data[start:end]

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """All ids of each text."""
        for group in batched(texts, TEXTS_AT_ONCE):
            # The tokenizer folds case and parts a word from the mark after it; doing
            # so here leaves fewer different words to encode.
            split = [_MARK_AFTER_WORD.sub(rb" \1", (t or "").encode("utf-8", "surrogatepass").lower()).split() for t in group]
            found = [list(map(self.get, words)) for words in split]
            gaps = [(ids, at, words[at]) for words, ids in zip(split, found, strict=True) for at in _gaps(ids)]
            if gaps:
                self.learn({word for _, _, word in gaps})
            for ids, at, word in gaps:
                ids[at] = self[word]
            yield from map(b"".join, found)


def _gaps(values: list) -> Iterator[int]:
    """Where ``values`` holds None."""
    at = -1
    for _ in range(values.count(None)):
        at = values.index(None, at + 1)
        yield at


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_token: int = END_TOKEN,
    id_col: str = "doc_id",
    text_col: str = "text",
    checksums: bool = False,
) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: (id, piece, start, length, ids).

    ``ids`` holds little-endian 32-bit token ids; ``end_token`` closes every
    document, so that null and empty texts give one piece of one token. With
    ``checksums`` the ids stay in their task and ``ids_crc32`` takes their place.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    result = "ids_crc32 long" if checksums else "ids binary"
    end, width = np.array([end_token], dtype="<u4").tobytes(), 4 * capacity

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordTokens(shared.value)
        for batch in batches:
            rows = []
            for doc, ids in zip(batch["id"], words.encode(batch["text"]), strict=True):
                data = ids + end
                for piece, at in enumerate(range(0, len(data), width)):
                    part = data[at : at + width]
                    rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part) if checksums else part))
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", result.split()[0]])

    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInPandas(freeing(cut), f"id {id_type}, piece int, start long, length long, {result}").withColumnRenamed("id", id_col)


def fill_bin(counts: dict[int, int], room: int) -> dict[int, int]:
    """Lengths, with multiplicity, whose sum is the largest that fits into ``room``.

    Bit s of a bitset says whether some choice of the lengths seen so far sums
    to s. Longer pieces are offered first and the search ends at a full bin, so
    short ones stay for later gaps.
    """
    reach, steps, within = 1, [], (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, take = min(counts[length], room // length), 1
        while left:
            take = min(take, left)
            steps.append((length, take, reach))
            reach |= (reach << (length * take)) & within
            left -= take
            take *= 2
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= length * take
    return chosen


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns of lengths and how many bins use each, together using up ``counts``."""
    left, plan = {k: v for k, v in counts.items() if v > 0}, []
    while left:
        longest = max(left)
        left[longest] -= 1
        pattern = fill_bin({k: v for k, v in left.items() if v}, capacity - longest)
        left[longest] += 1
        pattern[longest] = pattern.get(longest, 0) + 1
        times = min(left[k] // n for k, n in pattern.items())
        for k, n in pattern.items():
            left[k] -= n * times
            if not left[k]:
                del left[k]
        plan.append((pattern, times))
    return plan


def assign_bins(pieces: DataFrame, capacity: int, keys: list[str]) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, packed by ``length``.

    ``keys`` name the columns that identify a piece. Pieces of equal length are
    interchangeable; they are ranked in salted groups, so that a length shared
    by a third of all pieces still spreads over many tasks.
    """
    by_length = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    if not by_length:
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    # Where the pieces of each length go: from rank ``first`` on, ``each`` per bin.
    slots: dict[int, list[tuple[int, int, int, int]]] = {length: [] for length in by_length}
    used, bins = dict.fromkeys(by_length, 0), 0
    for pattern, times in plan_bins(by_length, capacity):
        offset = 0
        for length, each in pattern.items():
            slots[length].append((used[length], each, bins, offset))
            used[length] += each * times
            offset += length * each
        bins += times
    table = {length: np.array(rows, dtype=np.int64).T for length, rows in slots.items()}

    n_salts = max(1, -(-max(by_length.values()) // RANKED_PIECES))
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64(*keys), F.lit(n_salts)).cast("int"))
    sizes = salted.groupBy("length", "_salt").count()
    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    ranked = salted.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_salt").orderBy(*keys)))
    numbered = ranked.join(starts, ["length", "_salt"]).withColumn("_rank", F.col("_rank") - 1 + F.col("_first"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        out = np.zeros((2, len(lengths)), np.int64)
        values, ranks = lengths.to_numpy(), ranks.to_numpy()
        for length in np.unique(values):
            rows = np.flatnonzero(values == length)
            first, each, base, offset = table[int(length)]
            use = np.searchsorted(first, ranks[rows], side="right") - 1
            nth = ranks[rows] - first[use]
            out[0, rows] = base[use] + nth // each[use]
            out[1, rows] = offset[use] + nth % each[use] * length
        return pd.DataFrame({"sequence_id": out[0], "offset": out[1]})

    placed = numbered.withColumn("_place", place("length", "_rank"))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_token: int = END_TOKEN,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Where each piece of each document goes.

    Returns (id, piece, start, length, ids_crc32, sequence_id, offset): ``start``
    counts the document's tokens before the piece, ``ids_crc32`` is the checksum
    of its little-endian 32-bit ids. Only documents longer than ``capacity`` are
    cut. Null texts count as empty, rows with null or repeated ids are packed
    like any other, and an empty table gives no rows. ``tokenizer_path`` defaults
    to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = cut_lineage(tokenize_pieces(docs, path, capacity, end_token, id_col, text_col, checksums=True))
    return assign_bins(pieces, capacity, [id_col, "piece", "ids_crc32"])
