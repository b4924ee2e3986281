"""How two tokenizers cut the same texts, and which of their tokens go together.

Copies are common in a corpus, so the work is done once for each distinct text:
texts are grouped by their full content, encoded by both tokenizers and cut
where tokens of both end at the same byte.  Two tokens that end there are
linked.  Counts of linked id pairs cover the whole corpus: each text counts as
often as it occurs.

No token reaches from a non-blank character over the blank after it, so a text
falls apart there, and a word that a block repeats is encoded and aligned once.

Distinct texts are kept in blocks of a few megabytes.  A block tells the rest of
the corpus only its distinct id pairs with their counts, and gets back the
corpus-wide counts of just these, so links themselves are never shuffled row by
row.
"""

from __future__ import annotations

import hashlib
import os
import re
import sys
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, functions as F

from tillbook.llm import textblocks, textbytes
from tillbook.llm.storage import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Bytes of text whose distinct pairs are counted together, and distinct words that are aligned at once.
BLOCK_BYTES = 2 << 20
ENCODE_WORDS = 10_000
#: Words that a tokenizer gets as one text.
TOGETHER = 500
#: Blanks after which a text can be cut for both tokenizers; the last character is never cut off.
_CUT = re.compile(r"(?<=\S) (?!\Z)")

_BLOCKS = ("block bigint, keys array<binary>, n_a array<bigint>, n_b array<bigint>, n_links array<bigint>, "
           "groups array<string>, pairs array<bigint>, counts array<bigint>, links binary")
_MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


class Vocabulary:
    """A tokenizer's function from texts to id lists, and the bytes and text form of each id."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], tokens: list[bytes]):
        self.encode = encode
        self.tokens = tokens
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        #: Whether a text can be encoded in parts: no token joins a non-blank character to a blank behind it.
        self.splits = not any(re.search(r"\S ", t.decode(errors="replace")) for t in tokens)


def byte_level(definition: bytes) -> Vocabulary:
    """A byte-level BPE tokenizer from its JSON definition; texts get a leading blank, special tokens are plain text."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    # Byte-level vocabularies write printable bytes as themselves and the others, in order, from code point 256 on.
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(hidden)}
    tokens = [b""] * tokenizer.get_vocab_size()
    for token, k in tokenizer.get_vocab().items():
        tokens[k] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()

    def encode(texts: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)]

    return Vocabulary(encode, tokens)


def pieces(model: bytes) -> Vocabulary:
    """A SentencePiece model, which adds the leading blank itself."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    names = [processor.id_to_piece(k) for k in range(processor.get_piece_size())]
    tokens = [bytes([int(name[3:-1], 16)]) if processor.is_byte(k) else name.replace("▁", " ").encode()
              for k, name in enumerate(names)]
    return Vocabulary(lambda texts: processor.encode(texts, num_threads=1), tokens)


class Aligned(NamedTuple):
    """Words (or whole texts) cut into groups: tokens and links of each, and its groups in writing.

    ``sound`` tells whether both tokenizers give the word back byte by byte.
    """

    n_a: np.ndarray
    n_b: np.ndarray
    n_links: np.ndarray
    links: np.ndarray
    written: list[str]
    sound: np.ndarray


def _encoded(words: list[str], v: Vocabulary, together: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens, the word of each, and whether each word comes back byte by byte; ``together`` words are encoded as one text."""
    ids, sound = [], np.ones(len(words), bool)
    size = np.fromiter((len(w.encode()) + 1 for w in words), np.int64, len(words))
    # Blanks at the end of a text would join those of the next word, so a line ends there.
    ends = sorted({*range(together, len(words), together), *(k + 1 for k, w in enumerate(words) if w[-1:].isspace()), len(words)})
    parts = [words[i:j] for i, j in zip([0, *ends], ends)]
    lines = [" ".join(part) for part in parts]
    for part, end, line, found in zip(parts, ends, lines, v.encode(lines)):
        if b"".join(map(v.tokens.__getitem__, found)) == b" " + line.encode():
            ids.append(found)
            continue
        for j, (word, found) in enumerate(zip(part, v.encode(part)), end - len(part)):
            if b"".join(map(v.tokens.__getitem__, found)) == b" " + word.encode():
                ids.append(found)
            else:
                sound[j], size[j] = False, 0
    flat = np.fromiter(chain.from_iterable(ids), np.int64)
    return flat, np.searchsorted(np.cumsum(size), np.cumsum(v.lengths[flat])), sound


def _align(words: list[str], a: Vocabulary, b: Vocabulary, together: int) -> Aligned:
    (flat_a, word_a, sound), (flat_b, word_b, sound_b) = _encoded(words, a, together), _encoded(words, b, together)
    sound &= sound_b
    flat_a, flat_b = flat_a[sound[word_a]], flat_b[sound[word_b]]
    n_a, n_b = (np.bincount(w[sound[w]], minlength=len(words)) for w in (word_a, word_b))
    # All words at once: a word's last tokens end together, so no group spans two words.
    ends_a, ends_b = np.cumsum(a.lengths[flat_a]), np.cumsum(b.lengths[flat_b])
    _, last_a, last_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
    n_links = np.diff(np.searchsorted(last_a, np.cumsum(n_a)), prepend=0)
    # Write the tokens group by group as a1,a2|b1: first those of A, then those of B.
    at_a = np.arange(len(flat_a)) + np.concatenate([[0], last_b + 1])[np.searchsorted(last_a, np.arange(len(flat_a)))]
    at_b = np.arange(len(flat_b)) + (last_a + 1)[np.searchsorted(last_b, np.arange(len(flat_b)))]
    laid, after = np.zeros(len(flat_a) + len(flat_b), np.int64), np.full(len(flat_a) + len(flat_b), ",", object)
    laid[at_a], laid[at_b] = flat_a, flat_b
    after[at_a[last_a]], after[at_b[last_b]] = "|", ";"
    tokens = list(map("%d%s".__mod__, zip(laid.tolist(), after.tolist())))
    ends = np.cumsum(n_a + n_b).tolist()
    written = ["".join(tokens[i:j])[:-1] for i, j in zip([0, *ends], ends)]
    return Aligned(n_a, n_b, n_links, flat_a[last_a] << 32 | flat_b[last_b], written, sound)


def _align_texts(texts: list[str | None], a: Vocabulary, b: Vocabulary) -> tuple[Aligned, np.ndarray]:
    """Texts cut into groups, with digests in place of the writing and links as positions in the returned distinct pairs."""
    number: dict[str, int] = {}
    cut, together = (_CUT.split, TOGETHER) if a.splits and b.splits else (lambda text: [text], 1)
    words = [[number.setdefault(w, len(number)) for w in cut(text)] if text else [] for text in texts]
    distinct = list(number)
    parts = [_align(distinct[k:k + ENCODE_WORDS], a, b, together) for k in range(0, max(len(distinct), 1), ENCODE_WORDS)]
    one = Aligned(*(sum((p.written for p in parts), []) if name == "written" else np.concatenate([getattr(p, name) for p in parts])
                    for name in Aligned._fields))
    sound = np.array([bool(one.sound[w].all()) for w in words], bool)
    words = [w if ok else [] for w, ok in zip(words, sound)]
    digests = [hashlib.sha256(";".join(map(one.written.__getitem__, w)).encode()).hexdigest() if w else "" for w in words]
    ends = np.cumsum([len(w) for w in words], dtype=np.int64)
    word = np.fromiter(chain.from_iterable(words), np.int64)

    def added(values: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values[word])])[ends], prepend=0)

    pairs, link = np.unique(one.links, return_inverse=True)
    times = one.n_links[word]
    shift = (np.cumsum(one.n_links) - one.n_links)[word] - (np.cumsum(times) - times)
    links = link[np.repeat(shift, times) + np.arange(int(times.sum()))]
    return Aligned(added(one.n_a), added(one.n_b), added(one.n_links), links, digests, sound), pairs


def _aligned(models):
    """Blocks of distinct texts: measures and links of each text, and the block's distinct pairs with their counts."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Tasks already keep all cores busy; more threads would only take memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        a, b = byte_level(models.value[0]), pieces(models.value[1])
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for block in textbytes.blocks(batch.column(1), BLOCK_BYTES):
                number += 1
                part = batch.slice(block.first, block.last - block.first)
                texts, pairs = _align_texts(part.column(1).to_pylist(), a, b)
                counts = np.zeros(len(pairs), np.int64)
                np.add.at(counts, texts.links, np.repeat(part.column(2).to_numpy(), texts.n_links))
                lists = [part.column(0), pa.array(texts.n_a), pa.array(texts.n_b), pa.array(texts.n_links),
                         pa.array(texts.written, pa.string()), pa.array(pairs), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), *(pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists),
                     pa.array([textblocks.squeeze(texts.links.astype(np.uint32))], pa.binary())],
                    ["block", "keys", "n_a", "n_b", "n_links", "groups", "pairs", "counts", "links"])

    return rows


def _measured(block: pa.Table, found: pa.Table) -> pa.Table:
    """Measures of each text of a block, from the corpus-wide counts of the block's pairs."""
    row = {name: block.column(name).combine_chunks().flatten() for name in ("keys", "n_a", "n_b", "n_links", "groups")}
    n_links = row["n_links"].to_numpy()
    total, best = np.zeros(len(found), np.int64), np.zeros(len(found), np.int64)
    position = found.column("position").to_numpy()
    total[position], best[position] = found.column("total").to_numpy(), found.column("best").to_numpy()
    links = textblocks.expand(block.column("links")[0].as_py(), int(n_links.sum()), np.uint32)
    ends = np.cumsum(n_links)

    def added(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values[links])])
        return sums[ends] - sums[ends - n_links]

    return pa.table([row["keys"], row["n_a"], row["n_b"], row["n_links"], row["n_links"], pa.array(added(best)),
                     pa.array(added(total)), row["groups"]], ["key", *_MEASURES, "groups_sha256"])


def align(documents: DataFrame, tokenizer: bytes, model: bytes, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row of ``documents``: how tokens of a byte-level BPE ``tokenizer`` (A) and a SentencePiece ``model`` (B) align.

    Both are given as the contents of their files.  Columns: doc_id, n_a and n_b
    (tokens), n_groups (stretches between bytes where tokens of both end),
    n_links (pairs of tokens that end together), n_best (links whose id pair is,
    corpus-wide, the most frequent one of its B id, ties included), count_sum
    (corpus-wide counts of the pairs, over all links) and groups_sha256 (digest
    of the groups, '' without tokens).

    A text that is null or empty, or that either tokenizer would change, has no
    tokens.  Rows with a repeated or null id each come back and count.
    """
    documents = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    key = F.unhex(F.sha2("text", 256))
    distinct = documents.where("text != ''").groupBy("text").agg(F.count("*").alias("n")).select(key.alias("key"), "text", "n")
    models = documents.sparkSession.sparkContext.broadcast((tokenizer, model))
    blocks = stored(distinct.mapInArrow(_aligned(models), _BLOCKS), "aligned")

    own = blocks.select(F.col("block").alias("in_block"), F.posexplode(F.arrays_zip("pairs", "counts")).alias("position", "pair"))
    own = own.select("in_block", "position", F.col("pair.pairs").alias("pair"), F.col("pair.counts").alias("n"))
    totals = stored(own.groupBy("pair").agg(F.sum("n").alias("total")), "pair-counts")
    id_b = F.col("pair").bitwiseAND(0xFFFFFFFF)
    # One row for each id of B's vocabulary at most.
    highest = F.broadcast(totals.groupBy(id_b.alias("b")).agg(F.max("total").alias("highest")))
    rated = totals.join(highest, id_b == F.col("b")).select("pair", "total", (F.col("total") == F.col("highest")).cast("bigint").alias("best"))
    found = own.drop("n").join(rated, "pair").select("in_block", "position", "total", "best")
    measures = blocks.select("block", "keys", "n_a", "n_b", "n_links", "groups", "links").groupBy("block").cogroup(
        found.groupBy("in_block")).applyInArrow(
        _measured, "key binary, " + ", ".join(f"{c} bigint" for c in _MEASURES) + ", groups_sha256 string")
    measures = stored(measures, "alignment")
    return documents.select("doc_id", key.alias("key")).join(measures, "key", "left").select(
        "doc_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in _MEASURES), F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
