"""Find benchmark items that occur in training documents.

An item counts through its windows of ``window`` consecutive words.  Finding
them is a prefix-filtered join of shingle sets:

1. The shingles of all windows are counted over the whole corpus.
2. A window can only occur where each of its shingles occurs, so its rarest
   one is the whole prefix that has to be looked up.
3. A place where that shingle occurs fixes where the window would begin; places
   that would cross the ends of the document are dropped (length and position).
4. What is left is compared word by word.

The items are the query set: they are taken in blocks of at most
``BLOCK_TEXT_BYTES`` of text, so what tasks hold is bounded for any benchmark.
Documents are never shuffled.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F, types as T

from tillbook.llm import textbytes
from tillbook.llm.storage import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_TEXT_BYTES = 4 << 20
SHINGLE = 3
#: Columns that the search adds.
FOUND = "n_words bigint, n_hit bigint, item_ids array<string>"


class ItemWindows:
    """The distinct windows of some items: word hashes, lengths, and who holds them."""

    def __init__(self, item_ids: list[str], texts: list[str | None], window: int) -> None:
        self.item_ids, found = item_ids, {}
        for block in textbytes.blocks(pa.array(texts, pa.string())):
            words = block.words(textbytes.PUNCTUATION)
            for k in range(block.last - block.first):
                own = words.hash[words.bounds[k]:words.bounds[k + 1]]
                for at in range(len(own) - window + 1) if len(own) > window else range(min(len(own), 1)):
                    found.setdefault(own[at:at + window].tobytes(), set()).add(block.first + k)
        self.length = np.array([len(key) // 8 for key in found], np.int64)
        self.words = np.zeros((len(found), window), np.uint64)
        for row, key in enumerate(found):
            self.words[row, :len(key) // 8] = np.frombuffer(key, np.uint64)
        self.holders = [sorted(owners) for owners in found.values()]
        # Every shingle of every window: (window, offset, hash); short windows are one shingle.
        rows, offsets, hashes = [], [], []
        for size in range(1, SHINGLE + 1):
            own = np.flatnonzero(self.length == size if size < SHINGLE else self.length >= size)
            for at in range(window - size + 1) if size == SHINGLE else [0]:
                fits = own[self.length[own] >= at + size]
                rows.append(fits)
                offsets.append(np.full(len(fits), at))
                hashes.append(_shingle(self.words[fits, at:at + size]))
        self.row, self.offset, self.shingle = map(np.concatenate, (rows, offsets, hashes))
        self.keys = np.unique(self.shingle)
        self.sizes = sorted({min(int(n), SHINGLE) for n in self.length})

    def keep_rarest(self, counts: dict[int, int]) -> None:
        """Leave of each window only the shingle that the corpus holds least often."""
        often = np.array([counts.get(k, 0) for k in range(len(self.keys))], np.int64)
        order = np.lexsort((self.offset, often[np.searchsorted(self.keys, self.shingle)], self.row))
        first = order[np.unique(self.row[order], return_index=True)[1]]
        first = first[np.argsort(self.shingle[first], kind="stable")]
        self.row, self.offset, self.shingle = self.row[first], self.offset[first], self.shingle[first]
        self.keys = np.unique(self.shingle)


def _shingle(words: np.ndarray) -> np.ndarray:
    out = np.full(len(words), words.shape[1], np.uint64)
    for k in range(words.shape[1]):
        out = textbytes.mix(out * np.uint64(3) + words[:, k])
    return out


def _lookup(keys: np.ndarray, words: textbytes.Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Word positions where one of the sorted shingle keys begins, and which key it is."""
    n = max(len(words.hash) - size + 1, 0)
    hashes = _shingle(np.lib.stride_tricks.sliding_window_view(words.hash, size)) if n else np.zeros(0, np.uint64)
    at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    hit = np.flatnonzero(keys[at] == hashes)
    hit = hit[words.text[hit] == words.text[hit + size - 1]]
    return hit, at[hit]


def _count_shingles(items: ItemWindows, text: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(items.keys), np.int64)
        for batch in batches:
            for block in textbytes.blocks(batch.column(text)):
                words = block.words(textbytes.PUNCTUATION)
                for size in items.sizes:
                    total += np.bincount(_lookup(items.keys, words, size)[1], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["shingle", "n"])

    return count


def _search_block(
    items: ItemWindows, block: textbytes.Block,
) -> tuple[textbytes.Words, np.ndarray, dict[int, set[int]]]:
    """The block's words, which of them are hit, and the items of each text that has any."""
    words = block.words(textbytes.PUNCTUATION)
    cover = np.zeros(len(words.hash) + 1, np.int64)
    owners: dict[int, set[int]] = {}
    for size in items.sizes if len(items.keys) else []:
        place, key = _lookup(items.keys, words, size)
        first = np.searchsorted(items.shingle, items.keys[key], side="left")
        many = np.searchsorted(items.shingle, items.keys[key], side="right") - first
        entry = np.repeat(first, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        start = np.repeat(place, many) - items.offset[entry]
        row = items.row[entry]
        end = start + items.length[row]
        text = words.text[np.repeat(place, many)]
        fits = (start >= words.bounds[text]) & (end <= words.bounds[text + 1])
        start, end, row, text = start[fits], end[fits], row[fits], text[fits]
        same = np.ones(len(start), bool)
        for k in range(items.words.shape[1]):
            inside = k < items.length[row]
            same &= ~inside | (words.hash[np.minimum(start + k, len(words.hash) - 1)] == items.words[row, k])
        np.add.at(cover, start[same], 1)
        np.add.at(cover, end[same], -1)
        for t, r in set(zip(text[same].tolist(), row[same].tolist())):
            owners.setdefault(t, set()).update(items.holders[r])
    return words, np.cumsum(cover)[:-1] > 0, owners


def _search(items: ItemWindows, text: str, spans_before: bool):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, spans, ids = [], [], []
            for block in textbytes.blocks(batch.column(text)):
                words, hit, owners = _search_block(items, block)
                counts = np.diff(words.bounds)
                n_words.append(counts)
                for k in range(len(counts)):
                    if k not in owners:
                        spans.append([])
                        ids.append([])
                        continue
                    own = np.flatnonzero(np.diff(hit[words.bounds[k]:words.bounds[k + 1]].astype(np.int8), prepend=0, append=0))
                    spans.append(own.tolist())
                    ids.append([items.item_ids[i] for i in sorted(owners[k])])
            if spans_before:
                spans = [a + b for a, b in zip(batch.column("hit_spans").to_pylist(), spans)]
                ids = [a + b for a, b in zip(batch.column("item_ids").to_pylist(), ids)]
            columns = {name: batch.column(name) for name in batch.schema.names}
            columns |= {
                "n_words": pa.array(np.concatenate(n_words) if n_words else [], pa.int64()),
                "hit_spans": pa.array(spans, pa.list_(pa.int64())),
                "item_ids": pa.array(ids, pa.list_(pa.string())),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return search


def _covered(spans: str):
    """How many words a flat list of begin, end, begin, end, ... covers, overlaps counted once."""
    pairs = F.array_sort(F.transform(
        F.sequence(F.lit(0), F.expr(f"int(size({spans}) / 2) - 1")),
        lambda i: F.struct(F.col(spans)[2 * i].alias("a"), F.col(spans)[2 * i + 1].alias("b"))))
    step = F.aggregate(
        pairs, F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("to")),
        lambda s, x: F.struct(
            (s["n"] + F.greatest(F.lit(0), x["b"] - F.greatest(s["to"], x["a"]))).cast("bigint").alias("n"),
            F.greatest(s["to"], x["b"]).cast("bigint").alias("to")))
    return F.when(F.size(spans) == 0, F.lit(0).cast("bigint")).otherwise(step["n"])


def find_benchmark_items(
    documents: DataFrame, items: DataFrame, *, text: str = "text", item_id: str = "item_id",
    item_text: str = "text", window: int = 13,
) -> DataFrame:
    """The documents with ``n_words``, ``n_hit`` (words inside an item's window) and ``item_ids``.

    Words are runs of digits, a-z (A-Z lower-cased) and non-ASCII characters.
    Every row of ``documents`` comes back once, repeated rows too; a null or
    empty text has no words.  Items without words, without a text or without an
    id match nothing.  An item shorter than ``window`` is one window.  Columns
    of the documents that have the name of an added one are replaced.
    """
    items = items.select(F.col(item_id).cast("string").alias("item_id"), F.col(item_text).alias("text")).dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = size // BLOCK_TEXT_BYTES + 1
    documents = documents.drop("n_words", "n_hit", "hit_spans", "item_ids")
    schema = T.StructType([
        *documents.schema.fields, T.StructField("n_words", T.LongType()),
        T.StructField("hit_spans", T.ArrayType(T.LongType())), T.StructField("item_ids", T.ArrayType(T.StringType()))])
    found = documents
    for k in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == k).collect()
        windows = ItemWindows([r.item_id for r in rows], [r.text for r in rows], window)
        if len(windows.keys):
            counted = documents.select(text).mapInArrow(
                _count_shingles(windows, text), "shingle bigint, n bigint")
            windows.keep_rarest({r.shingle: r.n for r in counted.groupBy("shingle").agg(F.sum("n").alias("n")).collect()})
        found = found.mapInArrow(_search(windows, text, k > 0), schema)
        if k + 1 < n_blocks:
            found = stored(found, "benchmark-search")
    return found.withColumns({"n_hit": _covered("hit_spans"), "item_ids": F.array_sort(F.array_distinct("item_ids"))})


def contaminated(n_hit: str = "n_hit", n_words: str = "n_words", one_in: int = 20):
    """Whether at least one in ``one_in`` of a document's words lies in a benchmark window."""
    return (F.col(n_hit) > 0) & (F.col(n_hit) * one_in >= F.col(n_words))
