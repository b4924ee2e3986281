"""Corpus jobs against brute force, on small invented texts with odd rows."""

import collections
import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tillbook.llm import (
    chunk_dedup, decontamination, katz_model, line_quality, near_duplicates, secret_scan, source_mixing, suffix_dedup,
    textblocks, token_counts, warc, web_archive,
)
from tillbook.session import shared_work_dir

SCHEMA = "doc_id bigint, text string, lang string, source string, n_words string"


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, near copies, a shared passage, long, blank, null and repeated rows."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abdeilmnorstué", k=rng.randint(2, 9))) for _ in range(3000)]

    def prose(n):
        return " ".join(rng.choices(vocabulary, k=n))

    base, passage = prose(120), prose(70)
    texts = [prose(rng.randint(25, 200)) for _ in range(40)] + [base, base, base.replace(base.split()[60], "changed"), base.upper()]
    texts += [prose(40) + "\n" + passage + "\n" + prose(40) for _ in range(3)]
    texts += [None, "", " \t\n", "one", "one two", "x" * 3000, prose(20000), "a b c d e f g h " * 30]
    out = [(i, t, ["en", "de", None][i % 3], f"s{i % 2}" if i % 7 else None, "clash") for i, t in enumerate(texts)]
    return out + [out[3], (None, texts[4], None, None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_near_duplicates_match_all_pairs(documents, rows):
    sets = []
    for row in rows:
        words = (row[1] or "").encode().lower().split()
        sets.append({tuple(words[k:k + 2]) for k in range(max(1, len(words) - 1))} if words else set())
    names = list(range(len(rows)))
    for _ in rows:
        for a in range(len(rows)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    names[a] = names[b] = min(names[a], names[b])
    smallest = {}
    for k, row in enumerate(rows):
        if row[0] is not None:
            smallest[names[k]] = min(smallest.get(names[k], row[0]), row[0])
    expected = sorted((str(r[0]), len(sets[k]), str(smallest[names[k]] if r[0] is not None else None)) for k, r in enumerate(rows))
    got = near_duplicates.near_duplicates(documents, shingle=2).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == expected
    assert all(r.kept == (r.doc_id is None or r.doc_id == r.component_id) for r in got)


def test_one_of_each_group_stays_whatever_its_id(spark):
    # Invented texts: a copy, two texts under one id, two texts without an id, and a row that repeats.
    text = {name: " ".join(f"{name}{k}" for k in range(30)) for name in "abcde"}
    rows = [(2, text["a"]), (1, text["a"]), (3, text["b"]), (3, text["c"]), (None, text["d"]), (None, text["e"]), (3, text["b"])]
    kept = corpus_pipeline.near_duplicate_groups(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[k] for k in (1, 2, 3, 4, 5)], key=str)


def test_repeated_bytes_match_brute_force(documents, rows):
    texts = [(r[0], (r[1] or "").encode()) for r in rows]
    seen = collections.Counter(t[k:k + 200] for _, t in texts for k in range(len(t) - 199))
    expected = []
    for i, text in texts:
        removed = bytearray(len(text))
        for k in range(len(text) - 199):
            if seen[text[k:k + 200]] > 1:
                removed[k:k + 200] = b"\1" * 200
        expected.append((str(i), len(text), bytes(b for b, gone in zip(text, removed) if not gone)))
    got = [(str(r.doc_id), r.n_bytes, bytes(r.kept)) for r in suffix_dedup.remove_repeats(documents).collect()]
    assert sorted(got) == sorted(expected)


def test_shared_passages_are_found_by_chunks(documents):
    found = {r.doc_id for r in chunk_dedup.repeated_passages(documents).collect()}
    assert {41, 45, 46} <= found
    assert not found & set(range(5, 40))


def test_every_passage_of_just_over_fifty_words_is_found(spark):
    # Invented texts: 500 passages of 51 short words, each in two documents at different places.
    rng = random.Random(12)
    prose = lambda n: " ".join("".join(rng.choices("abdeilmnorstu", k=rng.randint(2, 8))) for _ in range(n))
    texts = []
    for _ in range(500):
        passage = prose(51)
        texts += [f"{prose(rng.randint(5, 60))} {passage} {prose(rng.randint(5, 60))}" for _ in range(2)]
    found = chunk_dedup.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.first_doc_id) for r in found) == [(i, i - 1) for i in range(1, 1000, 2)]
    for r in found:
        assert texts[r.doc_id].encode()[r.start:r.end] in texts[r.first_doc_id].encode()


def test_equal_texts_are_cut_alike():
    rng = np.random.default_rng(7)
    for _ in range(50):
        text, before = (rng.integers(97, 123, n).astype(np.uint8) for n in (150, 40))
        alone = chunk_dedup._bounds(np.array([0, 150]), text)
        behind = chunk_dedup._bounds(np.array([0, 40, 40, 190]), np.concatenate([before, text]))
        assert (behind[behind >= 40] - 40).tolist() == alone.tolist()


def test_benchmark_windows_match_brute_force(spark, documents, rows):
    words = rows[10][1].split()
    items = [(1, " ".join(words[3:30])), (2, "One!"), (3, None), (4, "..."), (5, " ".join(words[:12]) + " absent"), (None, rows[11][1])]
    found = decontamination.find_benchmark_items(documents, spark.createDataFrame(items, "item_id int, text string"))
    got = {r.doc_id: (r.n_hit, r.item_ids) for r in found.collect() if r.n_hit}
    assert got == {10: (27, ["1"]), 50: (1, ["2"]), 51: (1, ["2"])}


def test_quality_measures_match_brute_force(documents, rows):
    for r in line_quality.rate_documents(documents).collect():
        if r.doc_id is None:
            continue
        text = rows[r.doc_id][1] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = collections.Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        repeated = {j for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for j in range(k, k + 8)}
        assert (r.n_words, r.n_repeat_words) == (len(words), len(repeated))
        assert r.kept == (len(words) >= 20 and 100 * len(repeated) <= 30 * len(words))


def test_boilerplate_goes_and_copies_stay(spark):
    # Invented pages: a footer under different texts, and many copies of one text.
    rng = random.Random(1)
    pages = [(i, " ".join(f"w{rng.random()}" for _ in range(30)) + "\nshared footer of the host", "h") for i in range(30)]
    pages += [(100 + i, "copied line with quite enough words to pass every rule that asks for twenty words or more in all of the text here", "h") for i in range(40)]
    pages += [(200, "few own words\n" + "shared footer of the host\n" * 5, "h")]
    kept = line_quality.clean_documents(spark.createDataFrame(pages, "doc_id int, text string, source string"), max_documents=20).collect()
    assert {r.doc_id for r in kept} == {p[0] for p in pages} - {200}
    assert not any("footer" in r.text for r in kept)


def test_boilerplate_is_counted_by_documents(spark):
    # Invented pages: a menu entry three times on each, a footer larger than the page's own text, and copies in larger number.
    rng = random.Random(4)
    footer = " ".join(f"f{k}" for k in range(30))
    own = lambda n: " ".join(f"w{rng.random()}" for _ in range(n))
    pages = [(i, f"Read more\n{own(25)}\nRead more\nRead more\n{footer}", "h") for i in range(30)]
    pages += [(100 + i, f"{own(10)}\n{footer}", "h") for i in range(30)]
    copied = [own(12) for _ in range(4)]
    pages += [(200 + i, "\n".join([*copied, footer]), "h") for i in range(90)]
    near = [own(15) for _ in range(5)]
    for i in range(90):
        words = "\n".join(near).split(" ")
        words[rng.randrange(len(words))] = f"changed{i}"
        pages.append((300 + i, " ".join(words), "h"))
    kept = line_quality.clean_documents(spark.createDataFrame(pages, "doc_id int, text string, source string"), max_documents=20).collect()
    assert {r.doc_id for r in kept} == {p[0] for p in pages if not 100 <= p[0] < 200}
    assert not any("Read more" in r.text or footer in r.text for r in kept)
    assert {r.doc_id: r.text for r in kept}.items() >= {p[0]: p[1] for p in pages if p[0] >= 300}.items()
    assert {r.text for r in kept if 200 <= r.doc_id < 300} == {"\n".join(copied)}


def test_a_large_menu_does_not_hide_pages_and_changed_copies_stay(spark):
    # Invented pages: few words of their own under a large menu, and copies of one text with one changed word each.
    rng = random.Random(6)
    own = lambda n: " ".join(f"w{rng.random()}" for _ in range(n))
    menu = "\n".join(own(10) for _ in range(10))
    pages = [(i, f"{own(8)}\n{menu}", "h") for i in range(400)]
    lines = [own(n).split() for n in (9, 14, 5, 30, 8, 12, 22)]
    for i in range(400):
        changed = [list(line) for line in lines]
        line = rng.choice(changed)
        line[rng.randrange(len(line))] = f"changed{i}"
        pages.append((1000 + i, "\n".join(map(" ".join, changed)), "h"))
    rated = line_quality.rate_documents(spark.createDataFrame(pages, "doc_id int, text string, source string")).collect()
    assert {r.doc_id for r in rated if r.kept} == set(range(1000, 1400))
    assert all(r.boilerplate == (list(range(1, 11)) if r.doc_id < 1000 else []) for r in rated)


def test_raked_weights_meet_the_targets(documents):
    targets = {"source": {"s0": 0.5, "s1": 0.3, "(none)": 0.2}}
    mixed = source_mixing.mix(documents, targets).collect()
    total = sum(r.n_tokens * r.weight for r in mixed)
    for name, share in targets["source"].items():
        own = sum(r.n_tokens * r.weight for r in mixed if (r.source or "(none)") == name)
        assert abs(own / total - share) < 0.01
    assert all(0 <= r.probability <= 1 for r in mixed)


def test_a_tiny_source_does_not_set_the_rate(spark, caplog):
    # Invented texts: two sources of equal size, and one short page with a source and a language of its own.
    rows = [(i, f"word{i} " * 500, "en", f"s{i % 2}") for i in range(400)]
    tiny = (1000, "few own words", "xx", "tiny")
    schema = "doc_id int, text string, lang string, source string"
    mixed = source_mixing.mix(spark.createDataFrame([*rows, tiny], schema)).collect()
    assert sum(r.n_tokens * r.probability for r in mixed) > 0.94 * 400 * 500
    # Its source, language and topic want different amounts of the same page.
    assert any("of its target" in r.getMessage() for r in caplog.records)


def test_sampling_rate_keeps_the_wanted_size(spark):
    cells = [(1000, 0.5), (1000, 1.0), (10, 40.0), (5, 0.0)]
    table = spark.createDataFrame(cells, "tokens bigint, weight double")
    for size in (100, 800, 1500):
        rate = source_mixing.sampling_rate(table, size)
        assert abs(sum(t * min(1, rate * w) for t, w in cells) - size) < 0.01 * size


def test_secrets_are_found_and_hidden(spark):
    # Invented credentials.
    rng = random.Random(2)
    key = lambda n: "".join(rng.choices("0123456789abcdef", k=n)) + "0a"
    texts = [(i, f"some text password={key(16)} and more") for i in range(30)]
    texts += [(100 + i, f"card {rng.randrange(10**15, 10**16)} was used") for i in range(30)] + [(200, None), (201, "plain")]
    documents = spark.createDataFrame(texts, "doc_id int, text string")
    assert {r.doc_id for r in secret_scan.find_secrets(documents).where("is_secret").collect()} == set(range(30))
    hidden = {r.doc_id: r.text for r in secret_scan.redact(documents).collect()}
    assert hidden[0] == "some text password=<SECRET> and more" and hidden[100] == texts[30][1] and hidden[200] is None


def test_every_place_and_form_of_a_secret_counts(spark):
    # Invented credentials.
    rng = random.Random(6)
    key = lambda n: "".join(rng.choices("0123456789abcdef", k=n)) + "0a"
    texts = [(i, f"some text password={key(16)} and more") for i in range(30)]
    texts += [(100 + i, f"see https://host.example/{key(16)} or card {rng.randrange(10**15, 10**16)}") for i in range(30)]
    twice = key(20)
    odd = [
        (200, f'at https://host.example/{twice} with token = "{twice}" there', 'at https://host.example/<SECRET> with token = "<SECRET>" there'),
        (201, "é password=hunter2024, then hunter2024 again", "é password=<SECRET>, then <SECRET> again"),
        (202, 'password: "Summer!2024x"', 'password: "<SECRET>"'),
        (203, "secret=correct-horse-battery", "secret=<SECRET>"),
        (204, "the author: John wrote it", "the author: John wrote it"),
    ]
    documents = spark.createDataFrame([*texts, *[o[:2] for o in odd]], "doc_id int, text string")
    found = secret_scan.find_secrets(documents).collect()
    assert all(dict([*texts, *[o[:2] for o in odd]])[r.doc_id][r.position - 1:].startswith(r.value) for r in found)
    assert sum(twice in r.value for r in found) == 2
    hidden = {r.doc_id: r.text for r in secret_scan.redact(documents).collect()}
    assert {o[0]: hidden[o[0]] for o in odd} == {o[0]: o[2] for o in odd}


def test_token_counts_match_plain_search():
    scores = {b"a": -1.0, b"ab": -1.5, b"b": -1.2, b"abc": -4.0, b" a": -1.1, b"c": -2.0, b"bc": -1.3}
    counter = token_counts.TokenCounter(scores)

    def best(text):
        if not text:
            return 0.0, 0
        options = [(scores.get(text[:k], counter.worst if k == 1 else None), k) for k in range(1, 4) if k <= len(text)]
        return max(((s + best(text[k:])[0], 1 + best(text[k:])[1]) for s, k in options if s is not None), key=lambda x: x[0])

    rng = random.Random(3)
    for _ in range(50):
        text = "".join(rng.choices("abcé ", k=12)).encode()
        assert counter.count([text]) == [sum(best(w)[1] for w in token_counts.PRE_TOKEN.findall(text))]


def test_scores_favour_what_was_learnt(documents, rows):
    scored = katz_model.score_texts(documents).collect()
    assert len(scored) == len(rows)
    assert {r.n_tokens for r in scored if r.doc_id in (47, 48, 49)} == {1}
    assert sum(r.score for r in scored) > sum(r.base_score for r in scored)


def test_counts_over_all_blocks_pass_32_bits():
    name, count = np.array([7], np.uint64), np.array([3_000_000_000], np.uint32)
    asked = {"block": [1, 2], "part": [0, 0], "n": [1, 1], "counts": [textblocks.squeeze(count)] * 2}
    words = katz_model._word_counts(pa.table(asked | {"names": [textblocks.pack(name)] * 2})).to_pylist()
    assert [textblocks.expand(r["counts"], 1, np.int64).tolist() for r in words] == [[6_000_000_000]] * 2
    unigrams = katz_model.Unigrams.of([6_000_000_000, 1, 0, 0, 0, 0, 0, 0])
    pairs = katz_model._pair_counts(unigrams)(pa.table(asked | {
        "contexts": [textblocks.pack(name)] * 2, "names": [textblocks.squeeze(name)] * 2, "word_counts": [words[0]["counts"]] * 2})).to_pylist()
    for column in ("pair_counts", "totals"):
        assert [textblocks.expand(r[column], 1, np.int64).tolist() for r in pairs] == [[6_000_000_000]] * 2


def test_archive_round_trip(spark):
    pages = [(3, "http://a", "x" * 150), (1, "http://b", "x" * 150), (2, None, None), (4, "http://c", "é" * 40), (5, "u", "é" * 40)]
    path = shared_work_dir(spark, "test-warc")
    web_archive.write_archive(spark.createDataFrame(pages, "page_id int, url string, html string"), path)
    records = spark.read.format("warc").load(path)
    got = {r.record_id: (r.record_type, r.payload_length, r.refers_to) for r in records.collect()}
    assert got["<urn:page:3>"] == ("revisit", 150, "<urn:page:1>")
    assert got["<urn:page:5>"] == ("response", 80, None) and got["<urn:page:2>"] == ("response", 0, None)
    digest = hashlib.sha256(("é" * 40).encode()).hexdigest()
    headers = spark.read.format("warc").schema("record_type string, payload_digest string").load(path)
    assert headers.where("record_type = 'response'").where(headers.payload_digest == f"sha256:{digest}").count() == 2
    assert warc.SCHEMA.startswith("record_type")


def test_empty_tables(documents, spark):
    none = documents.limit(0)
    items = spark.createDataFrame([], "item_id int, text string")
    for result in (
        near_duplicates.near_duplicates(none), line_quality.rate_documents(none), source_mixing.mix(none),
        secret_scan.find_secrets(none), decontamination.find_benchmark_items(none, items), chunk_dedup.repeated_passages(none),
        suffix_dedup.remove_repeats(none), katz_model.score_texts(none), token_counts.count_tokens(none, {b"a": -1.0}),
    ):
        assert result.count() == 0
