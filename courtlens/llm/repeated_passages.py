"""Removal of repeated passages by seeds that are extended to both sides.

A passage counts as repeated where 20 or more consecutive words occurred
before. Winnowing picks seeds: of every 20 words, the six-word run with the
lowest hash. Equal passages hold equal seeds at equal places, so only seeds
that occur twice can lie in repeats, and few do. Around each of those, the
seed is extended to every 20-word window that chose it, on both sides; windows
with the same words meet in one group, and all but the first occurrence are
repeats. Neighbouring windows run together into maximal repeats.

Work grows with the number of occurrences: a passage found in a million
documents gives a million rows for each of its windows and no pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtlens.functions.tasks import ship_with_tasks
from courtlens.llm.memory import freeing
from courtlens.llm.text import hash_runs, hash_words, mix, signed, split_words

ship_with_tasks(__name__)

WINDOW_WORDS = 20
SEED_WORDS = 6
# Occurrences of a seed that are ranked together.
RANKED_ROWS = 100_000


def choose_seeds(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all seed-sized runs, and for each window the place of its seed.

    The seed is the run with the lowest hash inside the window, the first one
    on ties; it depends on the window's words alone.
    """
    seed_words = min(SEED_WORDS, window)
    runs = hash_runs(words, seed_words)
    n, offsets = len(words) - window + 1, window - seed_words + 1
    if n <= 0:
        return runs, np.empty(0, np.int64)
    best, place = runs[:n].copy(), np.zeros(n, np.int64)
    for offset in range(1, offsets):
        lower = runs[offset : offset + n] < best
        best[lower] = runs[offset : offset + n][lower]
        place[lower] = offset
    return runs, np.arange(n) + place


def covered_words(starts: np.ndarray, n_words: int, window: int) -> np.ndarray:
    """Which of ``n_words`` words lie in a window that begins at one of ``starts``."""
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + window, n_words), -1)
    return np.cumsum(change[:-1]) > 0


def _with_repeats(docs: DataFrame, window: int, id_col: str, text_col: str) -> DataFrame:
    """``docs`` with ``_starts``, the words where a repeated window begins, and ``_copy``.

    ``_copy`` marks a text that a smaller id has as well: all of its windows are
    repeats, so seeds that only such copies share need no extension.
    """
    key = docs[id_col]
    id_type = docs.schema[id_col].dataType.simpleString()

    def seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, hashes, places, marks = [], [], [], []
            for doc, text in zip(batch["id"], batch["text"], strict=True):
                runs, chosen = choose_seeds(hash_words(split_words(text)), window)
                at = np.unique(chosen)
                if len(at):
                    whole = xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass"))
                    ids.append(np.full(len(at), doc))
                    hashes.append(runs[at])
                    places.append(at)
                    marks.append(mix(at.astype(np.uint64) + np.uint64(whole)))
            if ids:
                yield pd.DataFrame(
                    {
                        "id": np.concatenate(ids),
                        "seed": signed(np.concatenate(hashes)),
                        "at": np.concatenate(places).astype(np.int32),
                        "mark": signed(np.concatenate(marks)),
                    }
                )

    source = docs.select(key.alias("id"), F.col(text_col).alias("text")).where("id is not null")
    texts = source.select("id", F.md5("text").alias("digest"))
    originals = texts.groupBy("digest").agg(F.min("id").alias("original"), F.count("*").alias("n")).where("n > 1")
    copies = texts.join(originals, "digest").where("id <> original").select("id", F.lit(True).alias("_copy")).distinct()

    found = source.mapInPandas(freeing(seeds), f"id {id_type}, seed long, at int, mark long")
    # A mark stands for a text and a place in it; only exact copies have equal marks.
    # Aggregating keeps one row per seed and task, so a frequent passage costs little.
    repeated = (
        found.groupBy("seed")
        .agg(F.min("mark").alias("low"), F.max("mark").alias("high"), F.count("*").alias("n"))
        .where("low <> high")
        .select("seed", F.ceil(F.col("n") / RANKED_ROWS).cast("int").alias("parts"))
    )
    places = (
        found.select("id", "seed", "at")
        .join(repeated, "seed")
        .groupBy(F.col("id").alias("_id"))
        .agg(F.sort_array(F.collect_list(F.struct("at", "parts"))).alias("_places"))
        .join(copies.select(F.col("id").alias("_id")), "_id", "left_anti")
        .select("_id", F.col("_places.at").alias("_places"), F.col("_places.parts").alias("_parts"))
    )

    def extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[batch["_places"].notna()]
            found = []
            for doc, text, at, parts in batch[[id_col, text_col, "_places", "_parts"]].itertuples(index=False, name=None):
                words = hash_words(split_words(text))
                runs, chosen = choose_seeds(words, window)
                place = np.minimum(np.searchsorted(at, chosen), len(at) - 1)
                starts = np.flatnonzero(np.asarray(at)[place] == chosen)
                passages = hash_runs(words, window)[starts]
                found.append(
                    (
                        signed(mix(runs[chosen[starts]] + passages)),
                        (passages >> np.uint64(32)).astype(np.uint32).view(np.int32),
                        np.asarray(parts, np.int32)[place[starts]],
                        np.full(len(starts), doc),
                        starts.astype(np.int32),
                    )
                )
            if found:
                columns = map(np.concatenate, zip(*found, strict=True))
                yield pd.DataFrame(dict(zip(["passage", "check", "parts", "id", "start"], columns, strict=True)))

    # Both joins with the texts move them by id in the same way, so Spark does it once.
    windows = docs.join(places.hint("shuffle_hash"), key == F.col("_id"), "left").drop("_id").mapInPandas(
        freeing(extend), f"passage long, check int, parts int, id {id_type}, start int"
    )
    # Both hashes together identify the words by 96 bits. Occurrences of frequent
    # seeds are ranked in parts; the first of each part is ranked again.
    same = ["passage", "check"]
    # Rows with the same id and start are one place, so they share a rank.
    part = Window.partitionBy(*same, F.pmod(F.xxhash64("id"), F.col("parts"))).orderBy("id", "start")
    ranked = windows.withColumn("rank", F.dense_rank().over(part))
    # Both branches read the same columns and all ranks, so the windows move once.
    firsts = ranked.where("rank in (0, 1) and parts > 1").withColumn(
        "rank", F.dense_rank().over(Window.partitionBy(*same).orderBy("id", "start"))
    )
    later = ranked.unionByName(firsts).where("rank > 1 and parts > 0")
    starts = later.groupBy("id").agg(F.collect_list("start").alias("_starts"))

    repeats = starts.join(copies, "id", "full").withColumnRenamed("id", "_id")
    return docs.join(repeats.hint("shuffle_hash"), key == F.col("_id"), "left").drop("_id")


def _keep(text: str | None, starts: list[int] | None, copy: bool | None, window: int) -> tuple[list[bytes], int]:
    """The words of ``text`` outside repeated windows, and how many others there are."""
    words = split_words(text)
    if copy is True and len(words) >= window:
        return [], len(words)
    if starts is None:
        return words, 0
    covered = covered_words(np.asarray(starts), len(words), window)
    return [w for w, c in zip(words, covered.tolist(), strict=True) if not c], int(covered.sum())


def summarise_removal(docs: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What removing repeats does to each document: (id, n_words, n_removed, kept_sha256).

    ``kept_sha256`` is the digest of the kept words joined by single spaces.
    Words are whatever stands between ASCII white space; a null text has none.
    Texts shorter than a window lose nothing. Rows with a null id keep all
    words. Ids should be unique: rows that share one count as the same place.
    """
    narrow = docs.select(id_col, text_col)

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, starts, copy in batch[[id_col, text_col, "_starts", "_copy"]].itertuples(index=False, name=None):
                kept, gone = _keep(text, starts, copy, window)
                rows.append((doc, len(kept) + gone, gone, hashlib.sha256(b" ".join(kept)).hexdigest()))
            yield pd.DataFrame(rows, columns=[id_col, "n_words", "n_removed", "kept_sha256"])

    id_type = narrow.schema[id_col].dataType.simpleString()
    return _with_repeats(narrow, window, id_col, text_col).mapInPandas(
        remove, f"{id_col} {id_type}, n_words long, n_removed long, kept_sha256 string"
    )


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut from the text; other columns stay as they are.

    Texts without repeats keep their exact white space; the kept words of the
    others are joined by single spaces. A document made up of repeats alone
    keeps its row with an empty text.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, starts: pd.Series, copies: pd.Series) -> pd.Series:
        out = []
        for text, at, copy in zip(texts, starts, copies, strict=True):
            kept, gone = _keep(text, at, copy, window)
            out.append(b" ".join(kept).decode("utf-8", "surrogatepass") if gone else text)
        return pd.Series(out, dtype=object)

    # Columns of the table may have the names used here on the way.
    others = [c for c in docs.columns if c not in (id_col, text_col)]
    named = docs.select(id_col, text_col, *(F.col(f"`{c}`").alias(f"column_{i}") for i, c in enumerate(others)))
    joined = _with_repeats(named, window, id_col, text_col)
    shortened = joined.withColumn(text_col, cut(F.col(text_col), F.col("_starts"), F.col("_copy")))
    back = {c: F.col(f"column_{i}").alias(c) for i, c in enumerate(others)}
    return shortened.select(*(back.get(c, F.col(f"`{c}`")) for c in docs.columns))
