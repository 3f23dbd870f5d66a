"""Whitening of embeddings by their leading principal components.

Eigenvalues of the covariance are found by spectrum slicing: the signs in the LDL'
factors of a shifted matrix tell how many eigenvalues lie above the shift.  Counts
isolate each eigenvalue, Rayleigh quotient iteration then converges to it and its
vector, and counts on both sides of the result certify its number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.llm.staging import prepared, staged
from riskline.llm.vectors import LARGEST, arrays, matrix, usable_vectors

COMPONENTS = 16
# Entries become whole numbers of this fraction, moved up so that all usual ones are positive.
STEPS, OFFSET = 64, 1_000_000

OUTPUT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def count_above(symmetric: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are larger than the shift.

    Pivots are single diagonal entries or 2 x 2 blocks, whichever keeps the factors small.
    """
    rest, above = symmetric - shift * np.eye(len(symmetric)), 0
    while len(rest):
        diagonal = np.abs(rest.diagonal())
        one = int(diagonal.argmax())
        off = np.abs(np.triu(rest, 1))
        i, j = np.unravel_index(off.argmax(), off.shape)
        if diagonal[one] == 0 and off[i, j] == 0:
            break
        if diagonal[one] >= 0.64 * off[i, j]:
            pivot, signs = [one], [rest[one, one]]
        else:
            # The determinant is negative, so one eigenvalue of the block is positive.
            pivot, signs = [int(i), int(j)], [1.0, -1.0]
        above += sum(s > 0 for s in signs)
        others = np.delete(np.arange(len(rest)), pivot)
        side = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(pivot, pivot)], side.T)
        rest = (rest + rest.T) / 2
    return above


def _refined(symmetric: np.ndarray, shift: float, found: np.ndarray, size: float, fixed: bool) -> tuple[float, np.ndarray]:
    """An eigenvalue near the shift and its unit vector, at right angles to those found."""
    eye = np.eye(len(symmetric))
    vector = np.random.default_rng(len(found)).normal(size=len(symmetric))
    value = shift
    for step in range(30):
        try:
            vector = np.linalg.solve(symmetric - value * eye, vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(symmetric - (value + size * 1e-15) * eye, vector)
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - found.T @ (found @ vector)
        vector = vector / np.linalg.norm(vector)
        quotient = float(vector @ symmetric @ vector)
        if np.linalg.norm(symmetric @ vector - quotient * vector) <= 4e-16 * len(symmetric) * size and step > 1:
            break
        # The first steps keep the shift, so that they turn towards the eigenvalue next to it.
        value = shift if fixed or step < 3 else quotient
    return quotient, vector


def leading_components(symmetric: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit vectors as rows.

    Values that rounding cannot tell from 0 are left out, so there may be fewer than ``count``.
    """
    size = float(np.linalg.norm(symmetric))
    values, vectors = [], np.zeros((0, len(symmetric)))
    least = 1e-14 * len(symmetric) * size
    counts = {least: count_above(symmetric, least), size * 1.001: 0} if size else {}
    for number in range(1, min(count, counts.get(least, 0)) + 1):
        while True:
            low = max(s for s, above in counts.items() if above >= number)
            high = min(s for s, above in counts.items() if above < number)
            equal = high - low <= 1e-14 * size
            if equal or (counts[low] == number and counts[high] == number - 1):
                value, vector = _refined(symmetric, (low + high) / 2, vectors, size, equal)
                margin = 1e-13 * size
                if equal or (low - margin <= value <= high + margin
                             and count_above(symmetric, value + margin) < number <= count_above(symmetric, value - margin)):
                    break
            middle = (low + high) / 2
            counts[middle] = count_above(symmetric, middle)
        values.append(value)
        vectors = np.vstack((vectors, vector))
    return np.array(values), vectors


def _deviations(column: pa.Array, sums: np.ndarray, count: int) -> np.ndarray:
    """``count`` times each vector's distance from the mean, in whole numbers."""
    return count * matrix(column, np.int64) - sums


def covariance(fit: DataFrame, sums: np.ndarray, count: int, projection: np.ndarray) -> np.ndarray:
    """The covariance of the projected vectors ``x`` of ``fit``, which has ``count`` rows that add up to ``sums``."""
    size = projection.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            centred = _deviations(batch.column("x"), sums, count) / count @ projection
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype=np.int32)), arrays(total)], ["i", "row"])

    parts = fit.select("x").mapInArrow(run, "i int, row array<double>")
    entries = parts.select("i", F.posexplode("row").alias("j", "value")).groupBy("i", "j").agg(F.sum("value").alias("value"))
    out = np.zeros((size, size))
    for entry in entries.collect():  # as many entries as the matrix has
        out[entry["i"], entry["j"]] = entry["value"] / count
    return (out + out.T) / 2


def whitened_components(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each vector's whitened coordinates along the leading principal components.

    ``vectors`` has ``vec_id`` and ``embedding``.  Entries are first rounded down to 64ths; the
    components are fitted to every distinct result once.  ``usable_vectors`` says which rows are
    left out, here also those with entries of 2**40 or more.  Returns for each other row and
    component ``vec_id, component, n`` (vectors fitted to), ``deviation`` (squared distance from
    the mean, times ``n`` squared; null where no long holds it), ``whitened``, ``explained``
    (the component's share of the variance) and ``identity_error`` (how far the covariance of
    the result is from the identity).  Directions without variance are no components, so equal
    vectors alone give no rows.  Repeated rows are returned as often as they come.
    """
    prepared(vectors.sparkSession)
    scaled = F.transform("vector", lambda c: F.floor(c * STEPS).cast("long") + OFFSET)
    rows = staged(usable_vectors(vectors, LARGEST).select("vec_id", scaled.alias("x")), "scaled")
    fit = staged(rows.select("x").distinct(), "fit")
    totals = fit.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("total"), F.count("*").alias("n")).orderBy("pos").collect()
    if not totals:
        return vectors.sparkSession.createDataFrame([], OUTPUT)
    count, sums = totals[0]["n"], np.array([t["total"] for t in totals], np.int64)
    spread = covariance(fit, sums, count, np.eye(len(sums)))
    values, axes = leading_components(spread, components)
    if not len(values):
        return vectors.sparkSession.createDataFrame([], OUTPUT)
    projection = (axes / np.sqrt(values)[:, None]).T
    error = float(np.abs(covariance(fit, sums, count, projection) - np.eye(len(values))).max())
    explained = values / np.trace(spread)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = len(values)
        for batch in batches:
            far = _deviations(batch.column("x"), sums, count)
            squares = np.einsum("ij,ij->i", far, far)
            lost = np.einsum("ij,ij->i", far.astype(float), far.astype(float)) >= 2.0**63
            each = np.repeat(np.arange(len(far)), kept)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(each)),
                pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(far))),
                pa.array(np.full(len(each), count)),
                pa.array(squares[each], mask=lost[each]),
                pa.array((far / count @ projection).ravel()),
                pa.array(np.tile(explained, len(far))),
                pa.array(np.full(len(each), error)),
            ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(run, OUTPUT)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings along their sixteen leading components, each with unit variance."""
    return whitened_components(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
