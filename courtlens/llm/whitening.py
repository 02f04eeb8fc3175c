"""Whitening of embedding vectors: uncorrelated components of unit variance.

The leading eigenvectors of the covariance are found by a Jacobi-Davidson
search that never builds the matrix: each step multiplies a few vectors with the
covariance in one pass over the centred rows. A subspace grows by corrections,
each an approximate solution (a few steps of MINRES) of the equation that
carries an eigenvector guess to its eigenvector. Vectors whose residual reaches
double precision are locked and take no more part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlens.functions.tasks import ship_with_tasks
from courtlens.llm.sums import sum_over_tasks
from courtlens.llm.vectors import whole_vectors
from courtlens.plans.store import cut_lineage

ship_with_tasks(__name__)

OFFSET = 100_000
# MINRES steps for each correction.
INNER_STEPS = 3
# Subspaces beyond this many vectors per wanted one start again from the best.
WIDEST = 12
# Residuals of this size, relative to the largest eigenvalue, are rounding errors.
PRECISION = 2e-14
BLOCK_ROWS = 1024
Multiply = Callable[[np.ndarray], np.ndarray]


def _minres(multiply: Multiply, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of ``multiply(x) = right``, one per column, all columns in step."""
    tiny = np.finfo(float).tiny
    beta = np.linalg.norm(right, axis=0) + tiny
    v, v_before = right / beta, np.zeros_like(right)
    x, w, w_before = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    left = beta
    cos = cos_before = np.ones_like(beta)
    sin = sin_before = np.zeros_like(beta)
    for _ in range(steps):
        p = multiply(v)
        alpha = (v * p).sum(axis=0)
        p = p - alpha * v - beta * v_before
        beta_next = np.linalg.norm(p, axis=0) + tiny
        inner = cos * alpha - cos_before * sin * beta
        second, third = sin * alpha + cos_before * cos * beta, sin_before * beta
        first = np.hypot(inner, beta_next)
        cos_before, sin_before = cos, sin
        cos, sin = inner / first, beta_next / first
        w, w_before = (v - third * w_before - second * w) / first, w
        x = x + cos * left * w
        left = -sin * left
        v, v_before, beta = p / beta_next, v, beta_next
    return x


def _new_directions(candidates: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormal columns that span what ``candidates`` add to ``basis``."""
    kept = np.empty((len(basis), 0))
    for column in candidates.T:
        column = column / (np.linalg.norm(column) + np.finfo(float).tiny)
        known = np.hstack([basis, kept])
        for _ in range(3):
            column = column - known @ (known.T @ column)
            if (size := np.linalg.norm(column)) < 1e-8:
                break
            column = column / size
        else:
            kept = np.hstack([kept, column[:, None]])
    return kept


def leading_eigenpairs(multiply: Multiply, size: int, count: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and unit eigenvectors of a symmetric matrix.

    ``multiply`` gives the product of the matrix, which has no negative
    eigenvalue, with a block of columns.
    """
    count = min(count, size)
    rng = np.random.default_rng(seed)
    locked, found = np.empty((size, 0)), []
    basis = _new_directions(rng.normal(size=(size, 2 * count)), locked)
    images = multiply(basis)
    while True:
        small = basis.T @ images
        values, turn = np.linalg.eigh((small + small.T) / 2)
        order = np.argsort(-values)
        values, basis, images = values[order], basis @ turn[:, order], images @ turn[:, order]
        wanted = count - len(found)
        residuals = images[:, :wanted] - basis[:, :wanted] * values[:wanted]
        residuals -= locked @ (locked.T @ residuals)
        sizes = np.linalg.norm(residuals, axis=0)
        largest = max([values[0], *found])
        complete = locked.shape[1] + basis.shape[1] >= size
        done = np.full(wanted, True) if complete else sizes <= PRECISION * largest
        # Only leading guesses are locked: a later one may still be overtaken.
        n_done = wanted if done.all() else int(np.argmin(done))
        found += values[:n_done].tolist()
        locked = np.hstack([locked, basis[:, :n_done]])
        if len(found) == count:
            order = np.argsort(-np.array(found), kind="stable")
            return np.array(found)[order], locked[:, order]
        values, basis, images = values[n_done:], basis[:, n_done:], images[:, n_done:]
        residuals, sizes, wanted = residuals[:, n_done:], sizes[n_done:], wanted - n_done
        if basis.shape[1] > WIDEST * count:
            basis, images = basis[:, : 3 * count], images[:, : 3 * count]

        # Far from an eigenvector its own value may lead to a smaller pair nearby;
        # a shift above all values leads towards the largest.
        shift = np.where(sizes < 1e-3 * largest, values[:wanted], largest + sizes.max())
        guesses = np.hstack([locked, basis[:, :wanted]])

        def across(y: np.ndarray) -> np.ndarray:
            return y - guesses @ (guesses.T @ y)

        def projected(y: np.ndarray) -> np.ndarray:
            return across(multiply(y) - y * shift)

        corrections = _minres(projected, across(-residuals), INNER_STEPS)
        added = _new_directions(corrections, np.hstack([locked, basis]))
        if not added.shape[1]:
            added = _new_directions(rng.normal(size=(size, wanted)), np.hstack([locked, basis]))
        basis, images = np.hstack([basis, added]), np.hstack([images, multiply(added)])


def whiten(
    vectors: DataFrame, n_components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Whitened leading components of all usable vectors, one row per vector and component.

    Returns (id, component, n, deviation, whitened, explained, identity_error).
    Components count from 1 by falling variance; ``explained`` is the share of
    the whole variance. ``n`` is the number of vectors and ``deviation`` the
    exact sum over dimensions of (n * x - sum of x) squared, where x is 1024
    times the component, rounded down, plus 100,000. ``identity_error`` is the
    largest difference between the covariance of all whitened components and the
    identity.

    Vectors that are null, empty or not finite are left out, and so are those of
    another length than the first. Repeated rows count each time. Directions
    without variance have no whitened component: a single vector, or copies of
    one, give no rows, and neither does an empty table.
    """
    whole, length = whole_vectors(vectors, id_col, vector_col)
    rows = whole.select("id", F.transform("x", lambda c: c + OFFSET).alias("x"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            starts = range(0, len(batch), BLOCK_ROWS)
            yield pd.DataFrame({"x": [np.stack(batch["x"][at : at + BLOCK_ROWS]).tobytes() for at in starts]})

    # Every pass reads the rows again, so they are written once as plain blocks of numbers.
    blocks = cut_lineage(rows.select("x").mapInPandas(pack, "x binary"))

    def sum_blocks(partial: Callable[[np.ndarray], np.ndarray], *shape: int, whole: bool = False) -> np.ndarray:
        def add(batch: pd.DataFrame) -> np.ndarray:
            return sum(partial(np.frombuffer(x, np.int64).reshape(-1, length)) for x in batch["x"])

        return sum_over_tasks(blocks, add, shape, whole)

    sums = sum_blocks(lambda x: np.append(x.sum(axis=0), len(x)), length + 1, whole=True)
    total, n = sums[:-1], int(sums[-1])

    def centred(x: np.ndarray) -> np.ndarray:
        # Whole numbers until the division, so that centring costs no precision.
        return (x * n - total) / n

    def multiply(block: np.ndarray) -> np.ndarray:
        def add(x: np.ndarray) -> np.ndarray:
            c = centred(x)
            return c.T @ (c @ block)

        return sum_blocks(add, *block.shape) / n

    variance = sum_blocks(lambda x: np.array([(centred(x) ** 2).sum()]), 1)[0] / max(n, 1)
    values, directions = np.empty(0), np.empty((length, 0))
    if variance > 0:
        values, directions = leading_eigenpairs(multiply, length, n_components)
        varied = values > 1e-12 * values[0]
        values, directions = values[varied], directions[:, varied]
    scaled = directions / np.sqrt(values)

    def spread(x: np.ndarray) -> np.ndarray:
        white = centred(x) @ scaled
        return np.vstack([white.T @ white, white.sum(axis=0)])

    k = len(values)
    moments = sum_blocks(spread, k + 1, k) / max(n, 1)
    covariance = moments[:-1] - np.outer(moments[-1], moments[-1])
    identity_error = float(np.abs(covariance - np.eye(k)).max(initial=0))

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            away = np.stack(batch["x"]) * n - total
            # With millions of vectors the squares exceed 64 bits; Python's integers do not.
            small = length * int(np.abs(away).max()) ** 2 < 1 << 63
            squares = away if small else away.astype(object)
            yield pd.DataFrame({
                "id": batch["id"],
                "deviation": [Decimal(int(d)) for d in (squares * squares).sum(axis=1)],
                "whitened": list((away / n) @ scaled),
            })

    id_type = rows.schema["id"].dataType.simpleString()
    explained = F.array(*(F.lit(float(v / variance)) for v in values)) if k else F.array().cast("array<double>")
    white = rows.mapInPandas(project, f"id {id_type}, deviation decimal(38,0), whitened array<double>")
    return white.select("id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        F.col("id").alias(id_col),
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(explained, F.col("place") + 1).alias("explained"),
        F.lit(identity_error).alias("identity_error"),
    )
