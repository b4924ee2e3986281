"""Score texts with a Katz backoff model of word pairs, learnt from a part of the corpus.

Counts are discounted by Good-Turing.  What a context's seen successors give up
goes to the unseen ones in proportion to their unigram probability, so the
probabilities of every context sum to one exactly.  The unigram model gives its
own rest to unseen words, taken as one word.

Texts are kept in blocks, the counts in parts of the hashed vocabulary.  A block
sends a part each of its words or word pairs once, with its training count, and
gets back the count over all blocks, in 64 bits; texts are scored where they are.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F, types as T

from tillbook.llm import textblocks, textbytes
from tillbook.llm.storage import stored, text_blocks

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Counts up to this one are discounted.
DISCOUNTED = 5
#: Documents are dealt into this many folds by the CRC-32 of their id; one is held out.
FOLDS, HELD_OUT = 7, 2
#: Bytes of text for each part of the words, and of the word pairs.
WORD_PART_BYTES, PAIR_PART_BYTES = 64 << 20, 16 << 20
#: Bytes of text in a block; a block names each of its words and pairs once, so larger ones say less in all.
TEXT_BLOCK_BYTES = 7 << 20
#: A pair's name within its context has 48 bits.
_NAME = np.uint64((1 << 48) - 1)
_START, _END = np.uint64(1), np.uint64(2)


def discounts(times: np.ndarray) -> np.ndarray:
    """Factors for counts 0..DISCOUNTED, from how many words occur 0, 1, 2, ... times (Katz's form of Good-Turing).

    Where the counts are too few for a factor between 0 and 1, half an occurrence is taken off.
    """
    out = np.array([1.0] + [1 - 0.5 / r for r in range(1, DISCOUNTED + 1)])
    rest = (DISCOUNTED + 1) * times[DISCOUNTED + 1] / times[1] if times[1] else 1.0
    for r in range(1, DISCOUNTED + 1):
        if times[r] and rest < 1:
            factor = ((r + 1) * times[r + 1] / times[r] / r - rest) / (1 - rest)
            out[r] = factor if 0 < factor < 1 else out[r]
    return out


class Unigrams(NamedTuple):
    """Totals of the training words: tokens, distinct words, and discount factors."""

    tokens: int
    distinct: int
    factors: np.ndarray
    unseen: float

    @classmethod
    def of(cls, stats: list[int]) -> Unigrams:
        times = np.array([0, *stats[2:]], np.float64)
        factors = discounts(times)
        given_up = sum((1 - factors[r]) * r * times[r] for r in range(1, DISCOUNTED + 1))
        return cls(stats[0], stats[1], factors, (given_up + 1) / (stats[0] + 1))

    def probability(self, counts: np.ndarray) -> np.ndarray:
        seen = self.factors[np.where(counts <= DISCOUNTED, counts, 0)] * counts / (self.tokens + 1)
        return np.where(counts > 0, seen, self.unseen)


def _stats(counts: np.ndarray) -> list[int]:
    """Sum, number above zero, and how many are 1, 2, ... DISCOUNTED + 1."""
    return [int(counts.sum()), int((counts > 0).sum()), *np.bincount(counts[(counts > 0) & (counts <= DISCOUNTED + 1)], minlength=DISCOUNTED + 2)[1:].tolist()]


class _Tokens:
    """The tokens of a block: each text's words and one end, with the word before as context."""

    def __init__(self, row: dict) -> None:
        block = textblocks.opened(row)
        words = block.words()
        ids = row["doc_ids"]
        self.length = np.diff(words.bounds) + 1
        self.text = np.repeat(np.arange(len(ids)), self.length)
        last = np.cumsum(self.length) - 1
        self.word = np.full(len(self.text), _END)
        inner = np.ones(len(self.text), bool)
        inner[last] = False
        self.word[inner] = words.hash
        self.context = np.roll(self.word, 1)
        self.context[last - self.length + 1] = _START
        self.held_out = np.array([i is not None and zlib.crc32(str(i).encode()) % FOLDS == HELD_OUT for i in ids], bool)
        self.trains = ~self.held_out[self.text]
        self.names, self.which = np.unique(self.word, return_inverse=True)

    def counts(self, which: np.ndarray, n: int) -> np.ndarray:
        return np.bincount(which[self.trains], minlength=n).astype(np.uint32)

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct pairs in order of context: their context, name and first token; and the pair of each token."""
        name = textbytes.mix(self.context * np.uint64(3) + self.word) >> np.uint64(16)
        order = np.lexsort((name, self.context))
        context, name = self.context[order], name[order]
        new = np.ones(len(order), bool)
        new[1:] = (context[1:] != context[:-1]) | (name[1:] != name[:-1])
        which = np.empty(len(order), np.int64)
        which[order] = np.cumsum(new) - 1
        return context[new], name[new], order[new], which


_ASKED = "block bigint, part bigint, n bigint, names binary, counts binary"
_TOLD = "block bigint, part bigint, n bigint, counts binary, stats array<bigint>"


def _word_counts(table: pa.Table) -> pa.Table:
    """Training counts over all blocks for the words that blocks asked a part about."""
    sizes = table.column("n").to_pylist()
    names = np.concatenate([textblocks.unpack(b, n) for b, n in zip(table.column("names").to_pylist(), sizes)])
    counts = np.concatenate([textblocks.expand(b, n, np.uint32) for b, n in zip(table.column("counts").to_pylist(), sizes)])
    _, which = np.unique(names, return_inverse=True)
    total = np.bincount(which, weights=counts).astype(np.int64)
    ends = np.cumsum(sizes)
    told = [textblocks.squeeze(total[which[end - n:end]]) for n, end in zip(sizes, ends)]
    stats = [_stats(total)] + [None] * (len(sizes) - 1)
    return pa.table({"block": table.column("block"), "part": table.column("part"), "n": table.column("n"),
                     "counts": pa.array(told, pa.binary()), "stats": pa.array(stats, pa.list_(pa.int64()))})


def _joined(rows: list[dict], column: str, kind: type, n: str = "n") -> np.ndarray:
    own = sorted(rows, key=lambda row: row["part"])
    return np.concatenate([np.zeros(0, kind), *(textblocks.expand(row[column], row[n], kind) for row in own)])


_PAIRS_ASKED = "block bigint, part bigint, n bigint, contexts binary, names binary, counts binary, word_counts binary"
_PAIRS_TOLD = "block bigint, part bigint, n bigint, n_contexts bigint, pair_counts binary, successors binary, covered binary, totals binary, stats array<bigint>"


def _pair_counts(unigrams: Unigrams):
    """For each pair its training count; for each context its count, how many successors occur 1, 2, ... times, and their unigram share."""
    def told(table: pa.Table) -> pa.Table:
        sizes = table.column("n").to_pylist()
        read = lambda name, kind: np.concatenate([textblocks.expand(b, n, kind) for b, n in zip(table.column(name).to_pylist(), sizes)])
        contexts = np.concatenate([textblocks.unpack(b, n) for b, n in zip(table.column("contexts").to_pylist(), sizes)])
        names = np.concatenate([np.cumsum(textblocks.expand(b, n, np.uint64), dtype=np.uint64) & _NAME
                                for b, n in zip(table.column("names").to_pylist(), sizes)])
        counts, word_counts = read("counts", np.uint32), read("word_counts", np.int64)
        order = np.lexsort((names, contexts))
        new, new_context = np.ones(len(order), bool), np.ones(len(order), bool)
        new_context[1:] = contexts[order][1:] != contexts[order][:-1]
        new[1:] = new_context[1:] | (names[order][1:] != names[order][:-1])
        pair, context = np.cumsum(new) - 1, np.cumsum(new_context) - 1
        total = np.bincount(pair, weights=counts[order]).astype(np.int64)
        own, n_contexts = context[new], int(context[-1]) + 1
        share = np.where(total > 0, unigrams.probability(word_counts[order[new]]), 0.0)
        covered = np.bincount(own, weights=share, minlength=n_contexts).astype(np.float32)
        successors = np.stack([np.bincount(own[total == r], minlength=n_contexts) for r in range(1, DISCOUNTED + 1)], 1)
        totals = np.bincount(own, weights=total, minlength=n_contexts).astype(np.int64)
        place, place_context = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
        place[order], place_context[order] = pair, context
        out: dict[str, list] = {"n_contexts": [], "pair_counts": [], "successors": [], "covered": [], "totals": []}
        for n, end in zip(sizes, np.cumsum(sizes)):
            each = np.unique(place_context[end - n:end])
            out["n_contexts"].append(len(each))
            out["pair_counts"].append(textblocks.squeeze(total[place[end - n:end]]))
            out["successors"].append(textblocks.squeeze(successors[each].ravel()))
            out["covered"].append(textblocks.squeeze(covered[each]))
            out["totals"].append(textblocks.squeeze(totals[each]))
        stats = [_stats(total)] + [None] * (len(sizes) - 1)
        return pa.table({"block": table.column("block"), "part": table.column("part"), "n": table.column("n")} | out
                        | {"stats": pa.array(stats, pa.list_(pa.int64()))})

    return told


def _summed(told: DataFrame) -> list[int]:
    width = DISCOUNTED + 3
    sums = told.where("stats IS NOT NULL").agg(*[F.sum(F.get("stats", F.lit(k))) for k in range(width)]).first()
    return [int(x or 0) for x in sums]


def score_texts(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    Tokens are the words of a text, with A-Z lower-cased, and one end.  The model
    learns from all documents but the held-out fold.  ``score`` is the text's
    log10 probability, ``base_score`` that of a unigram model with one added to
    each count.  A null or empty text is just an end.  A row without an id is
    never held out, and repeated rows count as often as they occur.
    """
    blocks, size = text_blocks(documents, doc_id, text, TEXT_BLOCK_BYTES)
    word_parts, pair_parts = size // WORD_PART_BYTES + 1, size // PAIR_PART_BYTES + 1

    def ask_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens = _Tokens(row)
                counts = tokens.counts(tokens.which, len(tokens.names))
                at = textblocks.edges(tokens.names, word_parts)
                for part in np.flatnonzero(np.diff(at)).tolist():
                    a, b = at[part], at[part + 1]
                    yield pa.RecordBatch.from_pydict({
                        "block": [row["block"]], "part": [part], "n": [int(b - a)],
                        "names": [textblocks.pack(tokens.names[a:b])], "counts": [textblocks.squeeze(counts[a:b])]})

    words = stored(blocks.mapInArrow(ask_words, _ASKED).groupBy("part").applyInArrow(_word_counts, _TOLD), "word-counts")
    unigrams = Unigrams.of(_summed(words))

    def ask_pairs(left: pa.Table, right: pa.Table) -> pa.Table:
        row, = left.to_pylist()
        tokens = _Tokens(row)
        word_counts = _joined(right.to_pylist(), "counts", np.int64)[tokens.which]
        context, name, first, which = tokens.pairs()
        counts = tokens.counts(which, len(name))
        at = textblocks.edges(context, pair_parts)
        parts = np.flatnonzero(np.diff(at)).tolist()
        cut = [slice(at[k], at[k + 1]) for k in parts]
        return pa.table({
            "block": pa.array([row["block"]] * len(parts), pa.int64()), "part": pa.array(parts, pa.int64()),
            "n": pa.array([int(c.stop - c.start) for c in cut], pa.int64()),
            "contexts": pa.array([textblocks.pack(context[c]) for c in cut], pa.binary()),
            "names": pa.array([textblocks.squeeze(np.diff(name[c], prepend=np.uint64(0)) & _NAME) for c in cut], pa.binary()),
            "counts": pa.array([textblocks.squeeze(counts[c]) for c in cut], pa.binary()),
            "word_counts": pa.array([textblocks.squeeze(word_counts[first[c]]) for c in cut], pa.binary())})

    asked = blocks.groupBy("block").cogroup(words.drop("stats").groupBy("block")).applyInArrow(ask_pairs, _PAIRS_ASKED)
    pairs = stored(asked.groupBy("part").applyInArrow(_pair_counts(unigrams), _PAIRS_TOLD), "pair-counts")
    factors = discounts(np.array([0, *_summed(pairs)[2:]], np.float64))

    def scored(left: pa.Table, right: pa.Table) -> pa.Table:
        row, = left.to_pylist()
        tokens, answers = _Tokens(row), right.to_pylist()
        of_words, of_pairs = ([a for a in answers if (a["pair_counts"] is None) == kind] for kind in (True, False))
        count = _joined(of_words, "counts", np.int64)[tokens.which]
        context, _, _, which = tokens.pairs()
        pair_count = _joined(of_pairs, "pair_counts", np.int64)[which]
        own = (np.cumsum(np.concatenate([[True], context[1:] != context[:-1]])) - 1)[which]
        successors = np.concatenate([textblocks.expand(a["successors"], a["n_contexts"] * DISCOUNTED, np.int64).reshape(-1, DISCOUNTED)
                                     for a in sorted(of_pairs, key=lambda a: a["part"])]).astype(np.float64)
        covered = _joined(of_pairs, "covered", np.float32, "n_contexts").astype(np.float64)
        total = _joined(of_pairs, "totals", np.int64, "n_contexts").astype(np.float64)
        given_up = successors @ ((1 - factors[1:]) * np.arange(1, DISCOUNTED + 1))
        backoff = (given_up + 1) / (total + 1) / np.maximum(1 - covered, 1e-9)
        lower = unigrams.probability(count)
        seen = factors[np.where(pair_count <= DISCOUNTED, pair_count, 0)] * pair_count / (total[own] + 1)
        probability = np.where(pair_count > 0, seen, backoff[own] * lower)
        base = np.log10((count + 1) / (unigrams.tokens + unigrams.distinct + 1))
        n = len(tokens.length)
        return pa.table({
            "doc_id": left.column("doc_ids").combine_chunks().flatten(), "held_out": tokens.held_out,
            "n_tokens": pa.array(tokens.length, pa.int64()),
            "n_known": pa.array(np.bincount(tokens.text[count > 0], minlength=n), pa.int64()),
            "train_tokens": pa.array(np.full(n, unigrams.tokens), pa.int64()),
            "base_score": np.bincount(tokens.text, weights=base, minlength=n),
            "score": np.bincount(tokens.text, weights=np.log10(probability), minlength=n)})

    answers = words.drop("stats").unionByName(pairs.drop("stats"), allowMissingColumns=True)
    long, double = T.LongType(), T.DoubleType()
    schema = T.StructType([T.StructField(name, kind) for name, kind in {
        "doc_id": documents.schema[doc_id].dataType, "held_out": T.BooleanType(), "n_tokens": long, "n_known": long,
        "train_tokens": long, "base_score": double, "score": double}.items()])
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(scored, schema)
