"""Find passages that documents repeat, by content-defined chunks.

A gear hash rolls over the bytes of a text and cuts it where the hash is larger
than at the positions around it.  Cuts depend on the bytes near them only, so they
find each other again after an insertion, and chunks vary little in size, so whole
chunks cover most of any passage.  Chunks are compared by digest.  The first place
of a chunk, by document and position, keeps it; runs of later ones are repeated
passages.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F, Window

from tillbook.llm import textbytes
from tillbook.llm.storage import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Positions on either side that a cut's hash exceeds, a power of two: chunks of 33 bytes on average.
AROUND = 16
#: A longer stretch without a cut is split, so that no chunk is larger.
MAX_CHUNK = 1024
#: Shorter runs of repeated chunks are turns of phrase, not passages.
MIN_BYTES = 120
_GEAR = (textbytes.mix(np.arange(1, 257, dtype=np.uint64)) & np.uint64(0xFFFF)).astype(np.uint16)


def cuts(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Positions behind which the bytes are cut; the hash starts anew at each text, so equal texts are cut alike."""
    rolling = _GEAR[data]
    for span in (1, 2, 4, 8):  # the hash of 2 * span bytes from two hashes of span bytes
        longer = rolling.copy()
        longer[span:] += rolling[:-span] << np.uint16(span)
        begin = offsets[:-1, None] + np.arange(span)
        begin = begin[begin < offsets[1:, None]]
        longer[begin] = rolling[begin]
        rolling = longer
    # Zeros between the texts keep each text's cuts to itself.
    place = np.arange(len(data)) + np.repeat(np.arange(1, len(offsets)) * AROUND, np.diff(offsets))
    spaced = np.zeros(len(data) + len(offsets) * AROUND, np.uint16)
    spaced[place] = rolling
    highest = spaced
    span = 1
    while span < AROUND:  # the highest of the last 2 * span hashes from two of span hashes
        longer = highest.copy()
        np.maximum(highest[span:], highest[:-span], out=longer[span:])
        highest, span = longer, 2 * span
    return np.flatnonzero((rolling > highest[place - 1]) & (rolling >= highest[place + AROUND])) + 1


def _bounds(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Where chunks begin: at texts, at cuts, and at every MAX_CHUNK bytes without one."""
    at = np.unique(np.concatenate([offsets, cuts(offsets, data)]))
    gaps = np.diff(at)
    more = [np.arange(at[k] + MAX_CHUNK, at[k + 1], MAX_CHUNK) for k in np.flatnonzero(gaps > MAX_CHUNK)]
    return np.unique(np.concatenate([at, *more])) if more else at


def _chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in textbytes.blocks(batch.column(1)):
            if not len(block.data):
                continue
            at = _bounds(block.offsets, block.data)
            text = np.searchsorted(block.offsets, at[:-1], side="right") - 1
            digest = textbytes.hash_strings(block.data, at[:-1], at[1:])
            first = np.searchsorted(text, text, side="left")
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(text + block.first)), pa.array((np.arange(len(text)) - first).astype(np.int32)),
                pa.array((at[:-1] - block.offsets[text]).astype(np.int64)), pa.array(np.diff(at).astype(np.int32)),
                pa.array(digest.view(np.int64))], ["doc_id", "k", "start", "size", "digest"])


def repeated_passages(
    documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", min_bytes: int = MIN_BYTES,
) -> DataFrame:
    """One row for each repeated passage: doc_id, start, end (UTF-8 bytes) and first_doc_id.

    ``first_doc_id`` is the smallest document that has a chunk of the passage
    first; it may be the document itself.  Passages of fewer than ``min_bytes``
    are left alone.  Null and empty texts, and rows without an id, give nothing.
    Rows that repeat an id count as one document.
    """
    documents = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where("doc_id IS NOT NULL")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    chunks = documents.mapInArrow(_chunked, f"doc_id {id_type}, k int, start bigint, size int, digest bigint")
    # Written, so that a chunk which very many documents hold can be split in the join.
    first = stored(
        chunks.groupBy("digest").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.max(F.struct("doc_id", "start")).alias("last"))
        .where("first != last").select("digest", "first"), "first-chunks")
    later = chunks.join(first, "digest").where(F.struct("doc_id", "start") != F.col("first")).select(
        "doc_id", "k", "start", "size", F.col("first.doc_id").alias("first_doc_id")).dropDuplicates(["doc_id", "k"])
    in_text = Window.partitionBy("doc_id").orderBy("k")
    return (
        later.withColumn("run", F.col("k") - F.row_number().over(in_text))
        .groupBy("doc_id", "run").agg(
            F.min("start").alias("start"), F.max(F.col("start") + F.col("size")).alias("end"), F.min("first_doc_id").alias("first_doc_id"))
        .where(F.col("end") - F.col("start") >= min_bytes).drop("run")
    )
