"""Token alignment against a plain loop over bytes, on small invented texts."""

import collections
import hashlib
import os

import pytest

from tillbook.llm import token_alignment

TEXTS = [
    "The quick brown fox jumps over the lazy dog.", "The quick brown fox jumps over the lazy dog.", "Straße, naïve café — déjà vu",
    "  double  blanks\n\nand lines\t", "1234567 + 89 = ?", "emoji \U0001F600\U0001F9D1‍\U0001F680 end", "漢字かな交じり文", "a", " ", "",
    None, "<|endoftext|> <s> </s> <unk> <0x41>", "a▁b", "ends in a blank ", "ends in blanks  ", "two  ", " a", "nul\x00byte", "word " * 3000, "x" * 5000, "the the the of of",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    out = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(folder, name), "rb") as f:
            out.append(f.read())
    return out


def plain(texts, tokenizer, model):
    """Groups and links of each text, token by token, and measures from counts over all texts."""
    a, b = token_alignment.byte_level(tokenizer), token_alignment.pieces(model)
    groups = []
    for text in texts:
        ids_a, ids_b = ([], []) if not text else (a.encode([text])[0], b.encode([text])[0])
        found, left, right, at_a, at_b = [], [], [], 0, 0
        if text and b"".join(a.tokens[i] for i in ids_a) == b"".join(b.tokens[i] for i in ids_b) == b" " + text.encode():
            rest = list(ids_b)
            for i in ids_a:
                left.append(i)
                at_a += len(a.tokens[i])
                while at_b < at_a:
                    right.append(rest.pop(0))
                    at_b += len(b.tokens[right[-1]])
                if at_a == at_b:
                    found.append((left, right))
                    left, right = [], []
        groups.append(found)
    counts = collections.Counter((x[-1], y[-1]) for g in groups for x, y in g)
    highest = collections.defaultdict(int)
    for (_, y), n in counts.items():
        highest[y] = max(highest[y], n)
    out = []
    for g in groups:
        links = [(x[-1], y[-1]) for x, y in g]
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g)
        out.append((sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), len(links),
                    sum(counts[p] == highest[p[1]] for p in links), sum(counts[p] for p in links),
                    hashlib.sha256(written.encode()).hexdigest() if g else ""))
    return out


@pytest.mark.parametrize("block", [200, 8 << 20])
def test_alignment_matches_a_plain_loop(spark, files, monkeypatch, block):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", block)
    rows = [(k if k != 4 else None, t, "clash") for k, t in enumerate(TEXTS)]
    rows.append(rows[0])
    got = token_alignment.align(spark.createDataFrame(rows, "doc_id bigint, text string, n string"), *files).collect()
    expected = plain([r[1] for r in rows], *files)
    assert sorted(map(repr, map(tuple, got))) == sorted(repr((r[0], *e)) for r, e in zip(rows, expected))
    assert [r[1] for r, e in zip(rows, expected) if not e[0]] == ["", None, "a▁b"]


def test_no_documents(spark, files):
    assert token_alignment.align(spark.createDataFrame([], "doc_id bigint, text string"), *files).collect() == []
