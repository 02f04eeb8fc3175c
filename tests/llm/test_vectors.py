"""Vector codes and whitening against plain numpy. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from courtlens.llm import vector_codes, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, row string, x string"
NAN, INFINITE = float("nan"), float("inf")
BROKEN = [None, [], [1.0] * 5, [None] + [0.5] * 9, [NAN] + [0.5] * 9, [INFINITE] + [0.5] * 9]


def table(spark, rows, first_id=0):
    """Vectors with columns whose names the operators use themselves."""
    values = [(first_id + i, v, i % 3 or None, "a", "b") for i, v in enumerate(rows)]
    return spark.createDataFrame(values, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def drawn():
    rng = np.random.default_rng(5)
    spread = rng.normal(size=(400, 10)).astype(np.float32) * np.linspace(0.5, 0.05, 10, dtype=np.float32)
    spread[150:300] = spread[7]
    return spread


def whole(x):
    return np.floor(1024 * x.astype(float)).astype(np.int64)


def test_hilbert_curve_moves_one_cell_at_a_time():
    cells = np.array([[i, j, k] for i in range(8) for j in range(8) for k in range(8)])
    keys = [k.tobytes() for k in vector_codes.hilbert_keys(cells, 3)]
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert len(set(keys)) == len(cells)
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_shortlists_keep_the_nearest_entry_of_every_row_of_a_block():
    rng = np.random.default_rng(3)
    entries = rng.integers(-900, 900, (64, 4))
    blocks = rng.integers(-900, 900, (50, 1, 4)) + rng.integers(-60, 60, (50, 30, 4))
    lists = vector_codes.shortlists(blocks.min(axis=1), blocks.max(axis=1), entries)
    assert lists.mean() < 0.5
    for block, listed in zip(blocks, lists):
        assert listed[((block[:, None] - entries) ** 2).sum(axis=2).argmin(axis=1)].all()


@pytest.mark.parametrize("scale", [1, 40_000])
def test_codes_equal_plain_k_means(spark, drawn, scale):
    drawn = drawn * scale
    coded, books = vector_codes.compress_vectors(table(spark, [*drawn.tolist(), *BROKEN]), n_entries=32)
    x = np.pad(whole(drawn), ((0, 0), (0, 2))).reshape(len(drawn), 4, 3)
    expected = x[:32].transpose(1, 0, 2).copy()

    def nearest(part):
        away = ((x[:, part, None] - expected[part]) ** 2).sum(axis=2)
        return away.argmin(axis=1), away.min(axis=1)

    for _ in range(4):
        for part in range(4):
            found = nearest(part)[0]
            for entry in set(found):
                own = x[found == entry, part]
                expected[part, entry] = own.sum(axis=0) // len(own)
    assert (books == expected).all()
    codes, errors = zip(*(nearest(part) for part in range(4)))
    wanted = {i: (list(c), e) for i, (c, e) in enumerate(zip(np.stack(codes, 1).tolist(), sum(errors).tolist()))}
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == wanted


def test_codes_of_repeated_ids_and_of_no_vectors(spark):
    same = table(spark, [[0.5, 0.25]] * 2).selectExpr("1L vec_id", "embedding", "label")
    coded, books = vector_codes.compress_vectors(same)
    assert [(r.vec_id, r.code, r.error) for r in coded.collect()] == [(1, [0, 0, 0, 0], 0)] * 2
    coded, books = vector_codes.compress_vectors(table(spark, BROKEN[:2]))
    assert coded.count() == 0 and books.size == 0
    assert coded.columns == ["vec_id", "label", "code", "error"]


def test_whitened_components_equal_a_full_decomposition(spark, drawn):
    got = whitening.whiten(table(spark, [*drawn.tolist(), *BROKEN])).toPandas()
    x = whole(drawn) + 100_000
    away = len(x) * x - x.sum(axis=0)
    values, directions = np.linalg.eigh((away / len(x)).T @ (away / len(x)) / len(x))
    values, directions = values[::-1][:8], directions[:, ::-1][:, :8]
    white = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    expected = away / len(x) @ directions / np.sqrt(values)
    assert white.shape == expected.shape
    signs = np.sign((white * expected).sum(axis=0))
    assert np.abs(white * signs - expected).max() < 1e-9
    first = got[got.component == 1].sort_values("vec_id")
    assert list(first.deviation) == (away**2).sum(axis=1).tolist()
    assert got.identity_error.max() < 1e-9 and set(got.n) == {len(x)}
    assert np.allclose(got.explained[:8], values / np.trace(np.cov(x.T, bias=True)), rtol=1e-9)


def test_whitening_without_variance_gives_no_rows(spark):
    for rows in (BROKEN[:2], [[0.5, 0.25]], [[0.5, 0.25]] * 3):
        assert whitening.whiten(table(spark, rows)).count() == 0


@pytest.mark.parametrize("size", [3, 20, 200])
def test_eigenpairs_of_matrices_with_close_and_equal_values(size):
    rng = np.random.default_rng(size)
    turn = np.linalg.qr(rng.normal(size=(size, size)))[0]
    values = np.sort(1 + rng.random(size) * 0.1)[::-1]
    values[1:3] = values[1]
    matrix = (turn * values) @ turn.T
    found, directions = whitening.leading_eigenpairs(lambda block: matrix @ block, size, 8)
    assert np.allclose(found, values[:8], atol=1e-12)
    assert np.abs(matrix @ directions - directions * found).max() < 1e-12
    assert np.allclose(directions.T @ directions, np.eye(len(found)), atol=1e-12)
