"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are fitted by whole-number k-means, so the same vectors give the same
codes on any cluster. The parts at each position are sorted along a Hilbert
curve and cut into flat blocks, which makes the rows of a block lie close
together. A block keeps its bounding box and the sum of its rows. In each round
the distances between box and entries leave a shortlist of entries that can be
nearest to any row inside. A shortlist of one settles the block by its sum;
other blocks compare their rows with the shortlist only. Both ways are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlens.functions.tasks import ship_with_tasks
from courtlens.llm.sums import sum_over_tasks
from courtlens.llm.vectors import whole_vectors
from courtlens.plans.store import cut_lineage

ship_with_tasks(__name__)

BLOCK_ROWS = 128
# Cells of the curve's grid per dimension, as a power of two.
CURVE_BITS = 4
_BLOCK_SCHEMA = "part int, rows binary, x binary, low binary, high binary, total binary"


def hilbert_keys(cells: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Place along a Hilbert curve of each row of ``cells`` (0 to 2**bits - 1), as bytes that sort like it."""
    axes = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for axis in axes:
            # Turn or mirror the sub-cube, so that neighbouring ones join up.
            high = (axis & bit) != 0
            swapped = np.where(high, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(high, below, swapped)
            axis ^= swapped
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    parity = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        parity ^= np.where(axes[-1] & (1 << level), (1 << level) - 1, 0)
    axes ^= parity
    planes = [(axes >> level) & 1 for level in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).T.astype(np.uint8), axis=1)


def _whole(column: pd.Series, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.int64).reshape(-1, width)


def shortlists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Which entries can be nearest to a point in each box: boxes x entries.

    The entry nearest to the middle of a box is its favourite. Another entry is
    out if the favourite is closer to every point of the box. How much closer an
    entry is than the favourite is linear in the point, so it is largest at the
    corner that leans towards that entry.
    """
    away = (entries * entries).sum(axis=1)
    middle = (low + high) // 2
    favourite = (away - 2 * (middle @ entries.T)).argmin(axis=1)
    lean = entries - entries[favourite][:, None]
    corner = np.where(lean > 0, high[:, None], low[:, None])
    return 2 * (corner * lean).sum(axis=2) + away[favourite][:, None] - away >= 0


def nearest_entries(x: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of and exact squared distance to the nearest entry of each row; ties go to the first."""
    largest = max(np.abs(x).max(), np.abs(entries).max())
    # Doubles hold whole numbers below 2**53 exactly and multiply much faster.
    kind = np.float64 if 4 * x.shape[1] * int(largest) ** 2 < 1 << 53 else np.int64
    a, b = x.astype(kind), entries.astype(kind)
    away = (b * b).sum(axis=1) - 2 * (a @ b.T)
    found = away.argmin(axis=1)
    return found, (away[np.arange(len(x)), found] + (a * a).sum(axis=1)).astype(np.int64)


def _hilbert_blocks(rows: DataFrame, starts: np.ndarray) -> DataFrame:
    """One row per block of up to ``BLOCK_ROWS`` parts that follow each other on the curve."""
    n_parts, _, width = starts.shape
    # The grid spans the starting entries; parts outside count as on its border.
    floor, span = starts.min(axis=1), np.maximum(np.ptp(starts, axis=1), 1)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            x = np.stack(batch["x"]).astype(np.int64)
            x = np.pad(x, ((0, 0), (0, n_parts * width - x.shape[1]))).reshape(len(x), n_parts, width)
            for part in range(n_parts):
                cells = np.clip((x[:, part] - floor[part]) * (1 << CURVE_BITS) // span[part], 0, (1 << CURVE_BITS) - 1)
                yield pd.DataFrame({
                    "part": np.int32(part),
                    "place": [k.tobytes() for k in hilbert_keys(cells)],
                    "row": batch["row"],
                    "x": [v.tobytes() for v in x[:, part]],
                })

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for part, rows in batch.groupby("part"):
                x, ids = _whole(rows["x"], width), rows["row"].to_numpy(np.int64)
                for at in range(0, len(x), BLOCK_ROWS):
                    some = x[at : at + BLOCK_ROWS]
                    arrays = ids[at : at + BLOCK_ROWS], some, some.min(axis=0), some.max(axis=0), some.sum(axis=0)
                    out.append((part, *(a.tobytes() for a in arrays)))
            yield pd.DataFrame(out, columns=["part", "rows", "x", "low", "high", "total"])

    # The row number as last key lets Spark part a vector that is repeated very often.
    order = ["part", "place", "row"]
    parts = rows.mapInPandas(cut, "part int, place binary, row long, x binary")
    return cut_lineage(parts.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(pack, _BLOCK_SCHEMA))


def _listed(batch: pd.DataFrame, books: np.ndarray) -> Iterator[tuple[int, tuple, np.ndarray]]:
    """Part, block and shortlisted entry numbers of each block in ``batch``."""
    width = books.shape[2]
    for part, blocks in batch.groupby("part"):
        lists = shortlists(_whole(blocks["low"], width), _whole(blocks["high"], width), books[part])
        for block, listed in zip(blocks.itertuples(index=False), lists, strict=True):
            yield part, block, np.flatnonzero(listed)


def _refine(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks with every entry moved to the mean, rounded down, of the parts nearest to it."""
    width = books.shape[2]

    def add(batch: pd.DataFrame) -> np.ndarray:
        total = np.zeros((*books.shape[:2], width + 1), np.int64)
        for part, block, listed in _listed(batch, books):
            if len(listed) == 1:
                total[part, listed[0], :width] += np.frombuffer(block.total, np.int64)
                total[part, listed[0], width] += len(block.rows) // 8
                continue
            x = np.frombuffer(block.x, np.int64).reshape(-1, width)
            nearest = nearest_entries(x, books[part][listed])[0]
            member = np.arange(len(listed))[:, None] == nearest
            total[part, listed, :width] += member.astype(np.int64) @ x
            total[part, listed, width] += member.sum(axis=1)
        return total

    sums = sum_over_tasks(blocks, add, (*books.shape[:2], width + 1), whole=True)
    counts = sums[:, :, width:]
    return np.where(counts > 0, sums[:, :, :width] // np.maximum(counts, 1), books)


def compress_vectors(
    vectors: DataFrame,
    n_parts: int = 4,
    n_entries: int = 256,
    rounds: int = 4,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, (id, label, code, error), and the codebooks (part, entry, place).

    ``code`` has one entry number per part, ``error`` is the squared distance
    between the vector and its entries, both over whole numbers (1024 times the
    component, rounded down). Codebooks start as the vectors with the smallest
    ids, so there are fewer entries if there are fewer vectors; entries that no
    part is nearest to stay as they are.

    Vectors that are null, empty or not finite are left out, and so are those of
    another length than the first. A length that the parts do not divide is
    filled up with zeros. Repeated rows get a code each. Without vectors there
    are no rows and the codebooks are empty.
    """
    whole, length = whole_vectors(vectors, id_col, vector_col, label_col)
    rows = cut_lineage(whole.withColumn("row", F.monotonically_increasing_id()))
    width = -(-length // n_parts)
    first = rows.orderBy(F.col("id").asc_nulls_last(), "x").limit(n_entries).select("x").collect()
    named = rows.select("row", F.col("id").alias(id_col), F.col("label").alias(label_col))
    if not first:
        empty = named.select(id_col, label_col, F.array(F.lit(0)).alias("code"), F.lit(0).cast("long").alias("error"))
        return empty, np.zeros((n_parts, 0, 0), np.int64)
    start = np.pad(np.array([r[0] for r in first], np.int64), ((0, 0), (0, n_parts * width - length)))
    books = start.reshape(len(first), n_parts, width).transpose(1, 0, 2)
    blocks = _hilbert_blocks(rows, books)
    for _ in range(rounds):
        books = _refine(blocks, books)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, block, listed in _listed(batch, books):
                x = np.frombuffer(block.x, np.int64).reshape(-1, width)
                nearest, error = nearest_entries(x, books[part][listed])
                yield pd.DataFrame({
                    "row": np.frombuffer(block.rows, np.int64), "part": np.int32(part),
                    "entry": listed[nearest].astype(np.int32), "error": error,
                })

    assigned = blocks.mapInPandas(assign, "row long, part int, entry int, error long")
    codes = assigned.groupBy("row").agg(
        F.array(*(F.max(F.when(F.col("part") == p, F.col("entry"))) for p in range(n_parts))).alias("code"),
        F.sum("error").alias("error"),
    )
    return named.join(codes, "row").select(id_col, label_col, "code", "error"), books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers with commas between them."""
    return hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
