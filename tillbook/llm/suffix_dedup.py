"""Remove every passage of ``length`` bytes that occurs twice, by prefix doubling over text positions.

As in suffix sorting by prefix doubling, positions are named by the string that
begins there, names of longer strings follow from those of shorter ones, and a
position drops out as soon as its name is unique.  Names are hashes, so the name
of a longer string comes from the text itself and needs no look-up at a distant
position; Spark sorts and counts the names over the whole corpus:

1. Strings of ``SHORT`` bytes, at a content-defined 1 in ``SAMPLE`` positions.  A long
   string can only repeat if all sampled short ones inside it do.
2. Strings of the full length, at the positions that are left.

Texts are kept in blocks of a few megabytes.  A block sends each name once, so
a passage in a third of all documents is no burden, and gets back a bit for each.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F, types as T

from tillbook.llm import textblocks, textbytes
from tillbook.llm.storage import stored, text_blocks

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHORT = 50
SAMPLE = 32
#: Names that one task sorts at once, on average.
PART_NAMES = 2_000_000


class _Positions:
    """The text positions of a block that a round looks at, and their distinct names in order."""

    def __init__(self, names: np.ndarray, at: np.ndarray) -> None:
        self.at = at
        self.names, self.which, times = np.unique(names, return_inverse=True, return_counts=True)
        self.twice = times > 1


class _Text:
    """A block's texts with the hash sums that name any string of them."""

    def __init__(self, row: dict) -> None:
        _, _, self.data, self.offsets = textblocks.opened(row)

    def starts(self, length: int) -> np.ndarray:
        """Whether a string of the length fits into its text, for each position."""
        fits = np.zeros(len(self.data) + 1, np.int32)
        long = np.diff(self.offsets) >= length
        np.add.at(fits, self.offsets[:-1][long], 1)
        np.add.at(fits, self.offsets[1:][long] - length + 1, -1)
        return np.cumsum(fits[:-1]) > 0

    def short(self) -> _Positions:
        at = np.flatnonzero(self.starts(SHORT))
        names = textbytes.hash_spans(textbytes.CODES[self.data], at, at + SHORT)
        sampled = names % np.uint64(SAMPLE) == 0
        return _Positions(textbytes.mix(names[sampled]), at[sampled])

    def long(self, length: int, repeated: np.ndarray) -> _Positions:
        """Positions without a unique short string inside; ``repeated`` tells for the short names."""
        short = self.short()
        unique = np.zeros(len(self.data) + 1, np.int32)
        unique[short.at[~repeated[short.which]] + 1] = 1
        unique = np.cumsum(unique)
        at = np.flatnonzero(self.starts(length))
        at = at[unique[at + length - SHORT + 1] == unique[at]]
        return _Positions(textbytes.hash_spans(textbytes.CODES[self.data], at, at + length), at)


def _sent(block: int, positions: _Positions, n_parts: int) -> pa.Table:
    bounds = textblocks.edges(positions.names, n_parts)
    full = np.flatnonzero(np.diff(bounds))
    cut = [slice(bounds[k], bounds[k + 1]) for k in full]
    return pa.table({
        "block": pa.array([block] * len(full), pa.int64()), "part": pa.array(full, pa.int64()),
        "n": pa.array([c.stop - c.start for c in cut], pa.int64()),
        "names": pa.array([textblocks.pack(positions.names[c]) for c in cut], pa.binary()),
        "twice": pa.array([np.packbits(positions.twice[c]).tobytes() for c in cut], pa.binary()),
    })


_NAMES = "block bigint, part bigint, n bigint, names binary, twice binary"
_ANSWERS = "block bigint, part bigint, n bigint, repeated binary"


def _counted(table: pa.Table) -> pa.Table:
    """For every name that blocks sent to a part, whether it occurs twice or more in all."""
    sizes, packed, twice = (table.column(c).to_pylist() for c in ("n", "names", "twice"))
    names = np.concatenate([textblocks.unpack(data, n) for data, n in zip(packed, sizes)])
    own = np.concatenate([np.unpackbits(np.frombuffer(data, np.uint8), count=n) for data, n in zip(twice, sizes)]).astype(bool)
    order = np.argsort(names, kind="stable")
    same = names[order][1:] == names[order][:-1]
    repeated = own
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    # A name that one block has twice may be sent by others; they share a run of equal names, marked above.
    ends = np.cumsum(sizes)
    bits = [np.packbits(repeated[end - n:end]).tobytes() for n, end in zip(sizes, ends)]
    return pa.table({"block": table.column("block"), "part": table.column("part"), "n": table.column("n"), "repeated": pa.array(bits, pa.binary())})


def _answer(answers: list[dict], long: bool) -> np.ndarray:
    own = sorted((a for a in answers if a["long"] == long), key=lambda a: a["part"])
    return np.concatenate([np.zeros(0, bool), *(
        np.unpackbits(np.frombuffer(a["repeated"], np.uint8), count=a["n"]).astype(bool) for a in own)])


def remove_repeats(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """For each row of ``documents``: doc_id, n_bytes, spans and kept.

    ``spans`` are the (start, end) runs of UTF-8 bytes that lie in a string of
    ``length`` bytes which also begins anywhere else, in the same text or another;
    ``kept`` is what is left.  Both copies count: strings are judged on the input.
    ``length`` is at least ``SHORT``.  Null and empty texts have no bytes, and
    repeated rows are texts like any other.
    """
    blocks, size = text_blocks(documents, doc_id, text)
    short_parts, long_parts = (size // each // PART_NAMES + 1 for each in (SAMPLE, 4))

    def short_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from _sent(row["block"], _Text(row).short(), short_parts).to_batches()

    def long_names(left: pa.Table, right: pa.Table) -> pa.Table:
        row, = left.to_pylist()
        return _sent(row["block"], _Text(row).long(length, _answer(right.to_pylist(), False)), long_parts)

    def results(left: pa.Table, right: pa.Table) -> pa.Table:
        row, = left.to_pylist()
        answers, whole = right.to_pylist(), _Text(row)
        positions = whole.long(length, _answer(answers, False))
        at = positions.at[_answer(answers, True)[positions.which]]
        cover = np.zeros(len(whole.data) + 1, np.int32)
        np.add.at(cover, at, 1)
        np.add.at(cover, at + length, -1)
        removed = np.cumsum(cover[:-1]) > 0
        spans, kept = [], []
        for a, b in zip(whole.offsets, whole.offsets[1:]):
            edges = np.flatnonzero(np.diff(removed[a:b].astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
            spans.append([{"start": s, "end": e} for s, e in edges.tolist()])
            kept.append(whole.data[a:b][~removed[a:b]].tobytes())
        return pa.table({
            "doc_id": left.column("doc_ids").combine_chunks().flatten(), "n_bytes": pa.array(np.diff(whole.offsets)),
            "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            "kept": pa.array(kept, pa.binary())})

    def ask(names: DataFrame, long: bool) -> DataFrame:
        answers = names.groupBy("part").applyInArrow(_counted, _ANSWERS)
        return stored(answers.withColumn("long", F.lit(long)), "repeated-names")

    short = ask(blocks.mapInArrow(short_names, _NAMES), False)
    long = ask(blocks.groupBy("block").cogroup(short.groupBy("block")).applyInArrow(long_names, _NAMES), True)
    span = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    schema = T.StructType([T.StructField("doc_id", documents.schema[doc_id].dataType), T.StructField("n_bytes", T.LongType()),
                           T.StructField("spans", span), T.StructField("kept", T.BinaryType())])
    return blocks.groupBy("block").cogroup(short.union(long).groupBy("block")).applyInArrow(results, schema)
