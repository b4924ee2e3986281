"""The Jaccard join against all pairs, on small invented texts."""

import random

import pytest

from tillbook.llm import jaccard_join

SCHEMA = "doc_id bigint, text string, node string, size string"


@pytest.fixture(scope="module")
def rows():
    """Invented texts: families of edited copies of all lengths, a line that many share, copies, long, blank and null texts."""
    rng = random.Random(11)
    words = ["".join(rng.choices("abdeilmnorstuéX", k=rng.randint(2, 7))) for _ in range(800)]

    def edited(text, n):
        text = list(text)
        for _ in range(n):
            k = rng.randrange(len(text))
            text[k:k + rng.randint(0, 1)] = rng.choices(words, k=rng.randint(0, 2))
        return text

    texts = []
    for length in [3, 5, 6, 8, 9, 10, 12, 14, 16, 20, 25, 30, 45, 80, 160, 300, 1100]:
        base = rng.choices(words, k=length)
        texts += [" ".join(edited(base, rng.randint(0, 1 + length // 25))) for _ in range(9)]
        texts.append(" ".join(base[:length * 9 // 10]))
    line = " ".join(rng.choices(words, k=30))
    texts += [" ".join(rng.choices(words, k=25)) + "\n" + line for _ in range(40)]
    texts += [texts[5], texts[5].upper(), None, "", " \t\n", "one", "one two", "a b c d e f g h " * 30]
    rng.shuffle(texts)
    out = [(k, t, "clash", None) for k, t in enumerate(texts)]
    return out + [out[3], (None, texts[4], None, None), (None, texts[9], None, None), (7, texts[12], None, None)]


def expected(rows, length=5):
    sets = []
    for row in rows:
        words = (row[1] or "").encode().lower().split()
        sets.append({tuple(words[k:k + length]) for k in range(max(1, len(words) - length + 1))} if words else set())
    names = list(range(len(rows)))

    def root(k):
        while names[k] != k:
            k = names[k]
        return k

    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if sets[a] and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                names[root(a)] = root(b)
    smallest = {}
    for k, row in enumerate(rows):
        if row[0] is not None:
            smallest[root(k)] = min(smallest.get(root(k), row[0]), row[0])
    return sorted(repr((row[0], len(sets[k]), smallest.get(root(k)) if sets[k] else row[0])) for k, row in enumerate(rows))


@pytest.mark.parametrize("light, small_blocks", [(None, False), (0, True), (10, True), (14, False)])
def test_groups_match_all_pairs(spark, rows, monkeypatch, light, small_blocks):
    if small_blocks:
        for name, value in {"LIST_ROWS": 50, "LIST_MEMBERS": 6, "BLOCK_SETS": 4}.items():
            monkeypatch.setattr(jaccard_join, name, value)
    got = jaccard_join.overlapping_groups(spark.createDataFrame(rows, SCHEMA).repartition(3), light=light)
    assert sorted(repr(tuple(r)) for r in got.collect()) == expected(rows)


def test_long_words_of_two_letters_stay_apart(spark):
    """Invented words of 4096 letters: each half repeats the one before with its letters swapped."""
    word = "a"
    while len(word) < 4096:
        word += word.translate({97: 98, 98: 97})
    swapped = word.translate({97: 98, 98: 97})
    rows = [(1, word, None, None), (2, swapped, None, None), (3, f"w x y z {word} w x y z {swapped}", None, None)]
    got = jaccard_join.overlapping_groups(spark.createDataFrame(rows, SCHEMA))
    assert sorted(repr(tuple(r)) for r in got.collect()) == expected(rows)


def test_boundary_is_where_subsets_get_dearer_than_lists():
    assert jaccard_join.boundary({}) == 0
    assert jaccard_join.boundary({5: (10, 1000), 20: (1000, 2000)}) == 5
    assert jaccard_join.boundary({5: (10, 12)}) == 0


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)], [(1, "a b", None, None)]])
def test_nothing_to_link(spark, rows):
    got = jaccard_join.overlapping_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(r) for r in got] == [(r[0], int(bool(r[1])), r[0]) for r in rows]
