"""Vector codes and whitening against plain numpy versions on small made-up vectors."""

import hashlib
import random

import numpy as np
import pytest

from shelfwatch.llm.codebooks import compress
from shelfwatch.llm.whitening import leading_eigenvectors, whiten

SCHEMA = "vec_id long, embedding array<float>, label int, x int, component string, row long, code int"


def table(spark, rows):
    """Vectors with extra columns whose names clash with results."""
    return spark.createDataFrame([(i, v, label, 1, "c", 2, 3) for i, v, label in rows], SCHEMA)


def some_vectors(n, size, seed=0, steps=8):
    """Made-up vectors on a coarse grid, so that equal distances occur, with unusable and repeated ones."""
    rng = random.Random(seed)
    rows = [(3 * i + 1, [rng.randrange(-steps, steps) / 16 for _ in range(size)], rng.choice([None, 1, 1, 1, 2])) for i in range(n)]
    odd = [(0, None, 1), (2, [None] + [0.0] * (size - 1), 1), (5, [float("nan")] * size, 1), (8, [float("inf")] * size, 2), (11, [], 2)]
    return rows + odd + rows[:2]


def usable(rows):
    return [r for r in rows if r[1] and None not in r[1] and np.isfinite(r[1]).all()]


def plain_codes(rows, parts=8, entries=16, rounds=6):
    rows = sorted(usable(rows), key=lambda r: r[0])
    cut = np.floor(4096 * np.array([r[1] for r in rows])).astype(int).reshape(len(rows), parts, -1)
    first = [i for i, r in enumerate(rows) if i == 0 or rows[i - 1][0] != r[0]][:entries]
    books = cut[first].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        far = ((cut[:, :, None] - books[None]) ** 2).sum(3)
        near = far.argmin(2)
        for p in range(parts if step < rounds else 0):
            for e in set(near[:, p]):
                held = cut[near[:, p] == e, p]
                books[p, e] = held.sum(0) // len(held)
    error = far.min(2).sum(1)
    of_label = {label: sum(int(e) for e, r in zip(error, rows) if r[2] == label) for label in {r[2] for r in rows}}
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return sorted((r[0], "".join(f"{c:02x}" for c in near[i]), int(error[i]), of_label[r[2]], digest) for i, r in enumerate(rows))


@pytest.mark.parametrize("n,size,steps", [(1, 8, 8), (5, 16, 8), (17, 8, 2), (1300, 16, 4), (300, 64, 8)])
def test_codes_match_plain_lloyd(spark, n, size, steps):
    rows = some_vectors(n, size, seed=n, steps=steps)
    found = compress(table(spark, rows).repartition(3))
    assert found.columns[:5] == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, found.collect())) == plain_codes(rows)


def test_codes_of_nothing(spark):
    assert compress(table(spark, [(1, None, None)])).count() == 0


@pytest.mark.parametrize("size", [40, 64, 100])
def test_filtered_iteration_finds_close_eigenvectors(size):
    rng = np.random.default_rng(size)
    turn = np.linalg.qr(rng.standard_normal((size, size)))[0]
    values = np.sort(np.concatenate([[90, 40, 21.05, 21], rng.uniform(15, 20, size - 4)]))[::-1]
    matrix = turn * values @ turn.T
    found, axes = leading_eigenvectors(lambda block: matrix @ block, size, 8)
    assert found == pytest.approx(values[:8], rel=1e-12)
    assert np.abs(np.abs((axes * turn[:, :8]).sum(0)) - 1).max() < 1e-12


@pytest.mark.parametrize("n,size", [(400, 40), (90, 6), (5, 12)])
def test_whitening_matches_decomposition(spark, n, size):
    rows = some_vectors(n, size, seed=n)
    good = usable(rows)
    x = np.floor(1024 * np.array([r[1] for r in good])).astype(int) + 100_000
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    values, axes = values[::-1], axes[:, ::-1]
    count = min(8, int((values > 1e-9 * values[0]).sum()))
    assert count == min(8, size, n - 1)
    found = {}
    for r in whiten(table(spark, rows).repartition(3)).collect():
        found.setdefault(r.vec_id, {})[r.component] = r
    assert len(found) == n and all(sorted(of) == list(range(1, count + 1)) for of in found.values())
    total = x.sum(0)
    want = centred @ axes[:, :count] / np.sqrt(values[:count])
    for i, (vec_id, _, _) in enumerate(good):
        for c, r in found[vec_id].items():
            assert (r.n, r.deviation) == (len(x), int(((len(x) * x[i] - total) ** 2).sum()))
            assert abs(r.whitened) == pytest.approx(abs(want[i, c - 1]), abs=1e-8)
            assert r.explained == pytest.approx(values[c - 1] / values.sum(), rel=1e-9)
            assert r.identity_error < 1e-9


def test_whitening_without_variance(spark):
    assert whiten(table(spark, [])).count() == 0
    assert whiten(table(spark, [(1, [1.0, 2.0], 1), (2, [1.0, 2.0], 1)])).count() == 0
