"""Whitening of embeddings from exact integer cross-products.

Entries become whole levels, ``floor(scale * entry)``.  Their cross-products are
counted in bits: a task shifts each dimension of a batch to start at zero, packs
every bit plane across the rows into 64-bit words, and adds up the set bits of
the AND of each two planes, weighted by their places.  Sums over all tasks stay
integers, and so does the centring, so nothing is lost to a mean that is large
against the spread.  Only the finished covariance is turned into doubles.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCALE = 64
COMPONENTS = 32
#: Vectors with an entry beyond this are left out, like those with an infinite one.
LARGEST = 2.0 ** 40


class Whitening(NamedTuple):
    """Rows and level sums of the fitted vectors, and the kept components: variance, share of all variance, direction."""

    n: int
    sums: list[int]
    variance: np.ndarray
    explained: np.ndarray
    directions: np.ndarray
    identity_error: float


def _levels(vectors: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows with a usable vector, and their levels; short vectors are filled up with zeros."""
    vectors = vectors.cast(pa.large_list(pa.float64()))
    length = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    entries = vectors.flatten().to_numpy(zero_copy_only=False)  # a null entry becomes NaN
    row = np.repeat(np.arange(len(vectors)), length)
    bad = np.asarray(vectors.is_null())
    bad[row[~(np.abs(entries) < LARGEST)]] = True
    dense = np.zeros((len(vectors), int(length.max(initial=0))))
    dense[row, np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)] = entries
    rows = np.flatnonzero(~bad)
    return rows, np.floor(scale * dense[rows]).astype(np.int64)


def cross_products(levels: np.ndarray) -> np.ndarray:
    """Exact sums over rows of level times level for each two dimensions, as Python integers."""
    n, width = levels.shape
    low = levels.min(axis=0)
    shifted = levels - low
    n_bits = max(int(shifted.max()).bit_length(), 1)
    bits = np.zeros((width, n_bits, -(-n // 64) * 64), np.uint8)
    for k in range(n_bits):
        bits[:, k, :n] = ((shifted >> k) & 1).T
    planes = np.packbits(bits.reshape(width * n_bits, -1), axis=1).view(np.uint64)
    both = np.zeros((len(planes), len(planes)), np.int64)
    for k, plane in enumerate(planes):
        both[k, k:] = np.bitwise_count(planes[k:] & plane).sum(axis=1, dtype=np.int64)
    both = np.maximum(both, both.T).reshape(width, n_bits, width, n_bits)
    products = np.zeros((width, width), object)
    for a in range(n_bits):
        for b in range(n_bits):
            products += both[:, a, :, b].astype(object) * (1 << (a + b))
    # Undo the shift: x = shifted + low in both factors.
    low, total = low.astype(object), shifted.sum(axis=0).astype(object)
    return products + np.outer(low, total) + np.outer(total, low) + n * np.outer(low, low)


def _partial_sums(scale: int):
    """One row for each pair of dimensions of a task; i = -1 stands for the constant one, so (-1, j) is a plain sum."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1, 1), object)
        for batch in batches:
            kept, levels = _levels(batch.column(0), scale)
            if not len(kept):
                continue
            width = levels.shape[1] + 1
            if width > len(total):
                total, narrow = np.zeros((width, width), object), total
                total[:len(narrow), :len(narrow)] = narrow
            total[0, 0] += len(kept)
            if width > 1:
                total[0, 1:width] += levels.sum(axis=0).astype(object)
                total[1:width, 1:width] += cross_products(levels)
        i, j = np.triu_indices(len(total))
        yield pa.RecordBatch.from_arrays([
            pa.array(i - 1, pa.int32()), pa.array(j - 1, pa.int32()),
            pa.array([Decimal(int(x)) for x in total[i, j]], pa.decimal128(38, 0))], ["i", "j", "total"])

    return rows


def fit(vectors: DataFrame, *, embedding: str = "embedding", scale: int = SCALE, components: int = COMPONENTS) -> Whitening:
    """Principal components of all usable vectors, by falling variance.

    What reaches the driver is one number for each two dimensions.  Directions
    without variance (constant dimensions, fewer vectors than dimensions) are
    left out, so a single vector or an empty table has no components.
    """
    partial = vectors.select(embedding).mapInArrow(_partial_sums(scale), "i int, j int, total decimal(38,0)")
    found = {(r.i, r.j): int(r.total) for r in partial.groupBy("i", "j").agg(F.sum("total").alias("total")).collect()}
    n, width = found.get((-1, -1), 0), max((j for _, j in found), default=-1) + 1
    sums = [found[-1, j] for j in range(width)]
    covariance = np.zeros((width, width))
    for i in range(width):
        for j in range(i, width):
            covariance[i, j] = covariance[j, i] = (n * found[i, j] - sums[i] * sums[j]) / (n * n)
    if not width or not covariance.any():
        return Whitening(n, sums, np.zeros(0), np.zeros(0), np.zeros((width, 0)), 0.0)
    variance, directions = np.linalg.eigh(covariance)
    variance, directions = variance[::-1], directions[:, ::-1]
    kept = np.flatnonzero(variance > variance[0] * width * np.finfo(float).eps)[:components]
    variance, directions = variance[kept], directions[:, kept]
    # Whitening is linear, so the covariance of what it returns follows from that of the levels.
    scaled = directions / np.sqrt(variance)
    error = float(np.abs(scaled.T @ covariance @ scaled - np.eye(len(kept))).max())
    return Whitening(n, sums, variance, variance / np.trace(covariance), directions, error)


def _whitened(model: Whitening, scale: int):
    width, n_components = model.directions.shape
    scaled = model.directions / np.sqrt(model.variance)
    largest = max(map(abs, model.sums), default=0)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, levels = _levels(batch.column(1), scale)
            if not len(kept) or not n_components:
                continue
            levels = np.pad(levels, ((0, 0), (0, width - levels.shape[1])))
            bound = model.n * int(np.abs(levels).max()) + largest
            exact = levels if width * bound * bound < 1 << 63 else levels.astype(object)
            centred = exact * model.n - np.array(model.sums, exact.dtype)
            deviation = (centred * centred).sum(axis=1)
            if exact is levels:
                deviation = pa.array(deviation).cast(pa.decimal128(38, 0))
            else:
                deviation = pa.array([Decimal(x) if x < 10 ** 38 else None for x in deviation], pa.decimal128(38, 0))
            projected = (centred / model.n).astype(float) @ scaled
            row = np.repeat(np.arange(len(kept)), n_components)
            component = np.tile(np.arange(n_components), len(kept))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(kept[row])), pa.array(component + 1, pa.int32()),
                pa.array(np.full(len(row), model.n)), deviation.take(pa.array(row)), pa.array(projected.ravel()),
                pa.array(model.explained[component]), pa.array(np.full(len(row), model.identity_error)),
            ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows


def whiten(
    vectors: DataFrame, *, vec_id: str = "vec_id", embedding: str = "embedding", scale: int = SCALE, components: int = COMPONENTS,
) -> DataFrame:
    """For each usable vector and component: its whitened coordinate and how well the whitening holds.

    Columns: vec_id, component (from 1, by falling variance), n (vectors fitted),
    deviation (squared distance from the mean, times n squared, in levels; exact,
    null beyond 38 digits), whitened, explained (share of all variance), and
    identity_error (largest difference of the whitened covariance from the identity).

    A vector that is null, or holds a null, infinite, NaN or huge entry, is left
    out.  Shorter vectors count as having zeros at the end.  Repeated rows and
    ids count and come back as often as they stand; other columns are ignored.
    """
    id_type = vectors.select(F.col(vec_id)).schema[0].dataType.simpleString()
    model = fit(vectors, embedding=embedding, scale=scale, components=components)
    return vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).alias("embedding")).mapInArrow(
        _whitened(model, scale), f"vec_id {id_type}, component int, n bigint, deviation decimal(38,0), whitened double, "
        "explained double, identity_error double")
