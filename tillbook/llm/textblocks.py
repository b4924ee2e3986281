"""Texts in blocks, and packed arrays for what blocks and parts of the key space tell each other.

A table of blocks is written once, so a block keeps its number however often
tasks are repeated, and later steps can meet it again by that number.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle

from tillbook.llm import textbytes

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Texts are packed once and moved several times, so packing them well pays.
TEXT_LEVEL = 6


def pack(values: np.ndarray) -> bytes:
    """Sorted 64-bit values as compressed planes of the bytes of their differences."""
    return squeeze(np.diff(values, prepend=np.uint64(0)))


def unpack(data: bytes, n: int) -> np.ndarray:
    return np.cumsum(expand(data, n, np.uint64), dtype=np.uint64)


def in_blocks(size: int):
    """Texts gathered into one row for each block of about ``size`` bytes."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for block in textbytes.blocks(batch.column(1), size):
                number += 1
                ids = batch.column(0).slice(block.first, block.last - block.first)
                yield pa.RecordBatch.from_arrays([
                    pa.array([number]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                    pa.array([block.offsets.tolist()], pa.list_(pa.int64())),
                    pa.array([pa.Codec("zstd", TEXT_LEVEL).compress(block.data.tobytes(), asbytes=True)], pa.binary()),
                ], ["block", "doc_ids", "offsets", "data"])

    return rows


def opened(row: dict) -> textbytes.Block:
    """The texts of a row of the table of blocks."""
    offsets = np.array(row["offsets"], np.int64)
    size = int(offsets[-1])
    data = np.frombuffer(pa.decompress(row["data"], size, codec="zstd", asbytes=True) if size else b"", np.uint8)
    return textbytes.Block(0, len(offsets) - 1, data, offsets)


def edges(keys: np.ndarray, n_parts: int) -> np.ndarray:
    """Where each part's keys begin among sorted keys; a part is an equal share of all possible keys."""
    limits = np.array([(k << 64) // n_parts for k in range(1, n_parts)], np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, limits), [len(keys)]])


def squeeze(values: np.ndarray) -> bytes:
    """An array as compressed planes of its bytes."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True) if len(values) else b""


def expand(data: bytes, n: int, kind: type) -> np.ndarray:
    """The array of ``n`` values that ``squeeze`` packed."""
    if not n:
        return np.zeros(0, kind)
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, width * n, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, n).T).view(kind).ravel()
