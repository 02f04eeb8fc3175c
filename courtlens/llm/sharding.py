"""Reproducible shuffle of a table into equally long shards.

Rows are numbered 0..n-1 in key order. A Feistel network permutes the numbers
below the next even power of two; values outside 0..n-1 are permuted again
until they fall inside (cycle walking), which keeps the map a bijection. The
permuted number gives shard and slot by division, so both can be computed for
any row, and the row for any shard and slot, without looking at the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlens.functions.tasks import ship_with_tasks
from courtlens.llm.text import mix
from courtlens.plans.store import cut_lineage

ship_with_tasks(__name__)

ROUNDS = 6
# Low bits of monotonically_increasing_id that number the rows of a partition.
_ROW_BITS = 33


def permute(numbers: np.ndarray, n: int, seed: int = 0, inverse: bool = False) -> np.ndarray:
    """The place of each of ``numbers`` (all in 0..n-1) in the shuffle of n rows."""
    half = np.uint64(max(1, ((max(n, 2) - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed % (1 << 63)) * np.uint64(ROUNDS + 1))
    out = np.array(numbers, dtype=np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        x = out[walking]
        left, right = x >> half, x & mask
        for key in keys[::-1] if inverse else keys:
            if inverse:
                left, right = right ^ (mix(left ^ key) & mask), left
            else:
                left, right = right, left ^ (mix(right ^ key) & mask)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= np.uint64(n)]
    return out.astype(np.int64)


def locate(row: int, n: int, n_shards: int, seed: int = 0) -> tuple[int, int]:
    """Shard and slot of row number ``row`` of a table of ``n`` rows."""
    place = int(permute(np.array([row]), n, seed)[0])
    return place % n_shards, place // n_shards


def row_at(shard: int, slot: int, n: int, n_shards: int, seed: int = 0) -> int:
    """Number of the row that lies in ``slot`` of ``shard``."""
    return int(permute(np.array([slot * n_shards + shard]), n, seed, inverse=True)[0])


def shard_rows(docs: DataFrame, n_shards: int, seed: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shard and slot of every row: (id, size, text_crc32, row_number, shard, slot).

    ``size`` is the text's UTF-8 bytes plus 16. Row counts of shards differ by
    at most one and slots run from 0 without gaps. A null text counts as empty,
    null ids come first, rows that agree in id and text are interchangeable,
    and an empty table gives no rows. Only ids, sizes and checksums are moved.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    narrow = docs.select(
        F.col(id_col).alias("_id"),
        (F.coalesce(F.octet_length(F.col(text_col)), F.lit(0)) + 16).cast("long").alias("size"),
        F.coalesce(F.crc32(F.col(text_col)), F.lit(0)).cast("long").alias("text_crc32"),
    )
    order = ["_id", "text_crc32", "size"]
    placed = cut_lineage(
        narrow.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    )
    # One count per written partition, however many rows there are.
    parts = placed.groupBy(F.shiftright("_at", _ROW_BITS).alias("part")).count().orderBy("part").collect()
    numbers = np.array([r["part"] for r in parts], dtype=np.int64)
    starts = np.concatenate([[0], np.cumsum([r["count"] for r in parts])]).astype(np.int64)
    total = int(starts[-1])

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = batch.pop("_at").to_numpy()
            row = starts[np.searchsorted(numbers, at >> _ROW_BITS)] + (at & ((1 << _ROW_BITS) - 1))
            where = permute(row, total, seed)
            yield batch.assign(row_number=row, shard=(where % n_shards).astype(np.int32), slot=where // n_shards)

    schema = f"_id {placed.schema['_id'].dataType.simpleString()}, size long, text_crc32 long, row_number long, shard int, slot long"
    return placed.mapInPandas(place, schema).withColumnRenamed("_id", id_col)
