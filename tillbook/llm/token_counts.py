"""Count the tokens of texts under a unigram vocabulary.

A text falls into pre-tokens: words with the blank before them, and other blank
characters.  The best segmentation of a pre-token maximises the sum of its
pieces' scores.  The distinct pre-tokens of a batch are visited in the order of
a trie, so the forward scores of a prefix are computed once for all words that
share it; each word's count is stored at its end and looked up from then on.
Texts stay where they are: nothing is shuffled, and memory is bounded by
``MAX_STORED`` counts a task.
"""

from __future__ import annotations

import base64
import math
import re
import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PRE_TOKEN = re.compile(rb" ?[^\x20\x09-\x0D]+|[\x20\x09-\x0D]")
MAX_STORED = 1_000_000


def read_vocabulary(lines: Iterable[str]) -> dict[bytes, float]:
    """Scores of the pieces in a rank file ("base64 rank" lines), by Zipf's law: minus the log of the rank."""
    ranks = (line.split() for line in lines if line.strip())
    return {base64.b64decode(piece): -math.log(int(rank) + 2) for piece, rank in ranks}


class TokenCounter:
    """Counts of pre-tokens; a byte that no piece covers is a token of its own, worse than any piece."""

    def __init__(self, scores: dict[bytes, float]) -> None:
        self.scores, self.longest = scores, max(map(len, scores), default=1)
        self.worst = min(scores.values(), default=0.0) - 10.0
        self.stored: dict[bytes, int] = {}

    def learn(self, words: Iterable[bytes]) -> None:
        """Store the counts of new words, walking them as a trie."""
        if len(self.stored) > MAX_STORED:
            self.stored.clear()
        get, longest, before = self.scores.get, self.longest, b""
        best, count = [0.0], [0]
        for word in sorted(set(words) - self.stored.keys()):
            shared = 0
            for a, b in zip(word, before):
                if a != b:
                    break
                shared += 1
            del best[shared + 1:], count[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                top, n = best[end - 1] + self.worst, count[end - 1] + 1
                for start in range(max(0, end - longest), end):
                    score = get(word[start:end])
                    if score is not None and best[start] + score > top:
                        top, n = best[start] + score, count[start] + 1
                best.append(top)
                count.append(n)
            self.stored[word], before = count[len(word)], word

    def count(self, texts: list[bytes]) -> list[int]:
        split = [PRE_TOKEN.findall(text) for text in texts]
        self.learn(word for words in split for word in words)
        return [sum(map(self.stored.__getitem__, words)) for words in split]


def count_tokens(documents: DataFrame, vocabulary: dict[bytes, float], *, text: str = "text") -> DataFrame:
    """The documents without their text, with ``n_tokens`` and ``n_bytes``.

    Every row comes back once; a null or empty text has no tokens.  Columns that
    have the name of an added one are replaced.
    """
    documents = documents.drop("n_tokens", "n_bytes")
    others = [field for field in documents.schema.fields if field.name != text]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(vocabulary)
        for batch in batches:
            counts, sizes, part, size = [], [], [], 0
            for value in batch.column(text):
                part.append((value.as_py() or "").encode())
                size += len(part[-1])
                if size > 4 << 20:
                    counts += counter.count(part)
                    sizes += map(len, part)
                    part, size = [], 0
            counts += counter.count(part)
            sizes += map(len, part)
            kept = {field.name: batch.column(field.name) for field in others}
            yield pa.RecordBatch.from_pydict(kept | {"n_tokens": pa.array(counts, pa.int64()), "n_bytes": pa.array(sizes, pa.int64())})

    added = [T.StructField("n_tokens", T.LongType()), T.StructField("n_bytes", T.LongType())]
    return documents.mapInArrow(rows, T.StructType(others + added))
