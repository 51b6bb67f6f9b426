"""Whiten vectors along their strongest principal components.

The components are found by Chebyshev-filtered subspace iteration.  The covariance matrix is
never formed: a pass over the data multiplies it with a narrow block of directions, every task
adding up its own rows.  A Chebyshev polynomial of the covariance, built from such passes by its
three-term recurrence, stays small on the unwanted part of the spectrum and grows steeply above
it, so it turns the block towards the strongest components.  QR and a Rayleigh-Ritz step then
give eigenvectors, and their residuals tell when they are exact to double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.vectors import as_matrix, whole_vectors
from shelfwatch.session import StoredCopy
from shelfwatch.sources.tables import table_path

SCALE, SHIFT, COMPONENTS = 1024, 100_000, 8
#: Directions per component in the block, passes that explore the spectrum, highest polynomial degree.
WIDTH, EXPLORE, DEGREE = 4, 8, 12
#: Largest residual of an eigenvector, in units of the largest eigenvalue, and rounds to reach it.
RESIDUAL, MOST_ROUNDS = 1e-14, 50


def _added(rows: DataFrame, term: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """``term`` of every batch of ``x``, added up over all tasks; it has ``size`` cells."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                total += term(as_matrix(batch.column("x"))).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["cell", "total"])

    out = np.zeros(size)
    for row in rows.select("x").mapInArrow(run, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).collect():
        out[row.cell] = row.total
    return out


def covariance_times(rows: DataFrame, mean: np.ndarray, n: int) -> Callable[[np.ndarray], np.ndarray]:
    """The product of the vectors' covariance with a block of directions, by one pass over them."""
    def product(block: np.ndarray) -> np.ndarray:
        def term(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ block)

        return _added(rows, term, block.size).reshape(block.shape) / n

    return product


def _ritz(product: Callable, block: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best eigenvalues and eigenvectors in the span of ``block``, and the vectors' products."""
    basis = np.linalg.qr(block)[0]
    image = product(basis)
    values, turn = np.linalg.eigh((basis.T @ image + image.T @ basis) / 2)
    turn = turn[:, ::-1]
    return values[::-1], basis @ turn, image @ turn


def leading_eigenvectors(product: Callable[[np.ndarray], np.ndarray], size: int, wanted: int, width: int = WIDTH,
                         residual: float = RESIDUAL) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors of a symmetric, positive matrix given by its products.

    A Lanczos chain beside the first passes finds the lower end of the spectrum; the weakest
    direction of the block marks the upper end of its unwanted part.
    """
    wanted = min(wanted, size)
    draw = np.random.default_rng(0)
    block = np.eye(size) if size <= wanted * width else draw.standard_normal((size, wanted * width))
    values, vectors, image = _ritz(product, block)
    if block.shape[1] == size:
        return values[:wanted], vectors[:, :wanted]

    chain = [np.ones(size) / np.sqrt(size) + 0.1 * draw.standard_normal(size)]
    chain[0] /= np.linalg.norm(chain[0])
    seen = []
    for _ in range(min(EXPLORE, size - 1)):
        basis = np.linalg.qr(image)[0]
        both = product(np.column_stack([basis, chain[-1]]))
        image, step = both[:, :-1], both[:, -1]
        seen.append(step)
        rest = step - np.column_stack(chain) @ (np.column_stack(chain).T @ step)
        rest -= np.column_stack(chain) @ (np.column_stack(chain).T @ rest)
        over = np.linalg.norm(rest)
        if over <= 1e-10 * np.linalg.norm(step):
            break
        chain.append(rest / over)
    known = np.column_stack(chain[:len(seen)])
    lanczos = np.linalg.eigvalsh(known.T @ np.column_stack(seen))
    low = max(0.0, lanczos[0] - over)
    values, vectors, image = _ritz(product, image)

    best = np.inf
    for _ in range(MOST_ROUNDS):
        error = np.linalg.norm(image - vectors * values, axis=0)[:wanted].max() / max(values[0], 1e-300)
        if error <= residual or error <= 100 * residual and error > best / 2:  # exact, or as exact as sums can be
            return values[:wanted], vectors[:, :wanted]
        best = min(best, error)
        high = max(values[-1], low + 1e-12 * values[0])
        centre, half = (high + low) / 2, (high - low) / 2
        before, now = vectors, (image - centre * vectors) / half
        for _ in range(DEGREE - 1):
            before, now = now, 2 * (product(now) - centre * now) / half - before
        low = min(low, max(0.0, values[-1]))
        values, vectors, image = _ritz(product, now / np.linalg.norm(now, axis=0))
    raise RuntimeError("eigenvectors did not become exact")


def _project(n: int, sums: np.ndarray, axes: np.ndarray, explained: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = axes.shape[1]
        for batch in batches:
            if not batch.num_rows:
                continue
            x = as_matrix(batch.column("x")).astype(np.int64)
            apart = x - sums // n  # whole numbers first, so that nothing is lost in the squares
            centred = apart - (sums % n) / n
            squares = ((n * apart - sums % n) ** 2).sum(1)
            fits = (centred ** 2).sum(1) * float(n) ** 2 < 2.0 ** 63 * 0.999
            rows = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(np.repeat(np.arange(rows), count))),
                 pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), rows)),
                 pa.array(np.repeat(squares, count), mask=np.repeat(~fits, count)),
                 pa.array((centred @ axes).ravel()), pa.array(np.tile(explained, rows))],
                ["vec_id", "component", "deviation", "whitened", "explained"])

    return run


def whiten(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE, shift: int = SHIFT) -> DataFrame:
    """One row per usable vector of ``vectors`` (vec_id, embedding) and component.

    ``component``: 1 for the largest eigenvalue; ``n``: number of vectors; ``deviation``: exact
    sum over the dimensions of (n * x - sum of all x) squared, null where a long cannot hold it;
    ``whitened``: the centred vector on the component, with variance 1 over all vectors;
    ``explained``: the component's share of the total variance; ``identity_error``: how far the
    covariance of the whitened vectors is from the identity at most, by a pass over them.

    Vectors are left out as :func:`shelfwatch.llm.vectors.whole_vectors` says.  Repeated rows
    count as often as they stand there.  Directions without variance are no components, so
    equal vectors, a single one and an empty table give no rows.
    """
    whole = StoredCopy(whole_vectors(vectors, scale, shift), "vectors").df
    schema = "vec_id long, component int, deviation long, whitened double, explained double"
    sums = (whole.select(F.posexplode("x").alias("at", "x")).groupBy("at")
            .agg(F.sum("x").alias("total"), F.count("x").alias("n")).orderBy("at").collect())
    n = sums[0].n if sums else 0
    if not n:
        return vectors.sparkSession.createDataFrame([], schema).selectExpr(
            "vec_id", "component", "0L AS n", "deviation", "whitened", "explained", "0D AS identity_error")
    sums = np.array([row.total for row in sums], np.int64)
    mean = sums / n
    variance = _added(whole, lambda x: ((x - mean) ** 2).sum(0), len(sums)).sum() / n
    values, axes = leading_eigenvectors(covariance_times(whole, mean, n), len(sums), components)
    real = values > max(variance, 1e-300) * 1e-12
    values, axes = values[real], axes[:, real] / np.sqrt(values[real])

    def spread(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ axes
        return np.concatenate([white.sum(0), (white.T @ white).ravel()])

    count = len(values)
    moments = _added(whole, spread, count + count ** 2) / n
    covariance = moments[count:].reshape(count, count) - np.outer(moments[:count], moments[:count])
    error = float(np.abs(covariance - np.eye(count)).max(initial=0.0))
    return whole.mapInArrow(_project(n, sums, axes, values / max(variance, 1e-300)), schema).select(
        "vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained",
        F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The ``embeddings`` table along its eight strongest components."""
    return whiten(spark.read.parquet(table_path(base, "embeddings")))
