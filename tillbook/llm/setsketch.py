"""SetSketch: registers of exponentially spaced, truncated minima of hashed sets.

Every element of a set sends out a random stream of points, each falling into
one of the registers; a register keeps its smallest point, stored as the floor
of its logarithm to a base close to one.  Two registers of different sets are
equal with a probability close to the sets' Jaccard similarity, and the larger
of two registers is that of the united sets, so sketches merge.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

from tillbook.llm import textbytes

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BANDS = 48
ROWS = 6
REGISTERS = BANDS * ROWS
BASE = 1.001
#: Added to every register, so that minima up to e**SHIFT stay above zero.
SHIFT = 8.0


def sketch(elements: np.ndarray, owner: np.ndarray, n_sets: int) -> np.ndarray:
    """Registers of each set; ``elements`` are hashes, ``owner`` the number of the set each belongs to.

    An element stops once its points lie beyond all minima of its set, so large
    sets cost little more than one point an element.
    """
    best = np.full((n_sets, REGISTERS), np.inf)
    at, width, drawn = np.zeros(len(elements)), 1, 0
    while len(elements):
        step = np.arange(drawn + 1, drawn + width + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)
        bits = textbytes.mix(elements[:, None] + step)
        register = ((bits & np.uint64(0xFFFF)) * np.uint64(REGISTERS) >> np.uint64(16)).astype(np.int64)
        gaps = -np.log(((bits >> np.uint64(16)).astype(np.float64) + 0.5) * 2.0 ** -48) / REGISTERS
        points = at[:, None] + np.cumsum(gaps, axis=1)
        np.minimum.at(best.reshape(-1), (owner[:, None] * REGISTERS + register).ravel(), points.ravel())
        at = points[:, -1]
        going = at < best.max(axis=1)[owner]
        elements, owner, at = elements[going], owner[going], at[going]
        drawn, width = drawn + width, min(2 * width, 64)
    with np.errstate(divide="ignore", invalid="ignore"):
        levels = np.floor(1 + (SHIFT - np.log(best)) / np.log(BASE))
    return np.clip(np.nan_to_num(levels, neginf=0), 0, 65535).astype(np.uint16)


def bands(registers: np.ndarray) -> np.ndarray:
    """One hash for each band of registers of each sketch."""
    rows = registers.reshape(len(registers), BANDS, ROWS).astype(np.uint64)
    out = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), rows.shape[:2])
    for k in range(ROWS):
        out = textbytes.mix(out * np.uint64(3) + rows[:, :, k])
    return out


def similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity of pairs of sets, by maximum likelihood over all registers jointly.

    Given the set sizes, a register is larger on one side with a probability that
    falls linearly with the similarity; the likelihood of the observed numbers of
    larger, smaller and equal registers is concave, so bisecting its slope finds the top.
    """
    a_more, b_more = (a > b).sum(axis=1), (a < b).sum(axis=1)
    same = a.shape[1] - a_more - b_more
    part_a = size_a / (size_a + size_b)
    part_b = 1 - part_a
    low, high = np.zeros(len(a)), np.minimum(size_a, size_b) / np.maximum(size_a, size_b)
    for _ in range(30):
        j = (low + high) / 2
        slope = (same / np.maximum(j, 1e-9)
                 - a_more * part_b / np.maximum(part_a - part_b * j, 1e-9)
                 - b_more * part_a / np.maximum(part_b - part_a * j, 1e-9))
        low, high = np.where(slope > 0, j, low), np.where(slope > 0, high, j)
    return (low + high) / 2
