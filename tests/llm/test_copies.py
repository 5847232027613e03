"""Exact copies, near copies and repeated passages against brute force on random rows."""

import random
from collections import Counter

import numpy as np
import pytest

from oracle import assert_same_rows
from rollframe.llm import suffix_arrays
from rollframe.llm.exact_duplicates import DOCUMENT_COPIES_SQL, document_copies, exact_duplicates
from rollframe.llm.near_duplicates import (
    links_between_classes,
    links_in_crowds,
    near_duplicates,
    weighted_jaccard,
    without_near_duplicates,
)
from rollframe.llm.suffix_arrays import common_prefixes, repeated_starts, suffix_array, without_repeated_bytes
from rollframe.llm.suffix_automata import earlier_windows, without_earlier_passages


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_exact_copies_match_one_grouping_by_text(spark, data_root, where):
    assert_same_rows(document_copies(spark, f"{data_root}/{where}"), DOCUMENT_COPIES_SQL, f"{data_root}/{where}")


def test_exact_copies_of_odd_rows(odd_docs, no_docs):
    rows = exact_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows if r.doc_id in (1, 2, 4, 5)} == {
        (1, 2, 2, False), (2, 2, 2, True), (4, 5, 3, False), (5, 5, 3, True)
    }
    assert exact_duplicates(no_docs).count() == 0


def test_only_ascii_letters_are_folded(spark):
    docs = spark.createDataFrame([(1, "ABC É"), (2, "abc É"), (3, "abc é")], "doc_id long, text string")
    assert {r.doc_id: r.keep_id for r in exact_duplicates(docs).collect()} == {1: 2, 2: 2, 3: 3}


def test_suffix_array_and_prefixes_equal_sorting():
    chance = random.Random(3)
    for _ in range(400):
        text = [chance.randint(0, chance.choice([1, 2, 5])) for _ in range(chance.randint(0, 60))] * chance.choice([1, 1, 3])
        order = suffix_array(np.array(text, np.int64))
        assert order.tolist() == sorted(range(len(text)), key=lambda at: text[at:])
        prefixes = common_prefixes(np.array(text, np.uint8), order)
        for one, other in zip(order[1:], order):
            shared = 0
            while max(one, other) + shared < len(text) and text[one + shared] == text[other + shared]:
                shared += 1
            assert prefixes[one] == shared


def test_suffixes_with_long_slopes_and_many_symbols_equal_sorting():
    chance = random.Random(4)
    for _ in range(200):
        most = chance.choice([3, 255, 70_000])
        slope = sorted(chance.randint(0, most) for _ in range(chance.randint(1, 40)))
        flat = [chance.randint(0, most)] * chance.randint(1, 40)
        text = [symbol for _ in range(5) for symbol in chance.choice([slope, slope[::-1], flat, slope + flat, slope[:9]])]
        assert suffix_array(np.array(text, np.int64)).tolist() == sorted(range(len(text)), key=lambda at: text[at:])


def test_a_text_is_scanned_once_in_each_direction(monkeypatch):
    scans, scan = [], suffix_arrays._induce

    def counted(text, smaller, order, heads, forward):
        scans.append((len(text), forward))
        scan(text, smaller, order, heads, forward)

    monkeypatch.setattr(suffix_arrays, "_induce", counted)
    chance = random.Random(6)
    suffix_array(np.array([chance.randint(0, 3) for _ in range(500)] * 2, np.int64))
    assert [forward for size, forward in scans if size == 1000] == [True, False]


def test_repeated_and_earlier_windows_equal_counting():
    chance = random.Random(5)
    for _ in range(300):
        ids = sorted(chance.randint(0, 3) for _ in range(chance.randint(1, 6)))
        pieces = [bytes(chance.choice(b"ab") for _ in range(chance.randint(3, 25))) for _ in ids]
        windows = [(k, at, piece[at : at + 3]) for k, piece in enumerate(pieces) for at in range(len(piece) - 2)]
        counts = Counter(window for *_, window in windows)
        found = {(k, at + more) for k, at, many in repeated_starts(pieces, 3) for more in range(many)}
        assert found == {(k, at) for k, at, window in windows if counts[window] > 1}
        spaced = [b" ".join(bytes([letter]) for letter in piece) for piece in pieces]
        found = {(k, at + more) for k, at, many in earlier_windows(ids, spaced, 3) for more in range(many)}
        first = {}
        for k, _, window in windows:
            first.setdefault(window, ids[k])
        assert found == {(k, at) for k, at, window in windows if first[window] < ids[k]}


def _texts(seed: int, words: int) -> list[str]:
    """Random texts that share passages with each other and repeat some inside."""
    chance = random.Random(seed)
    passages = [" ".join(f"w{chance.randint(0, 400)}" for _ in range(chance.randint(5, words))) for _ in range(12)]
    return [" ".join(chance.choices(passages, k=chance.randint(0, 5))) for _ in range(60)] + ["ab " * 90, "x" * 300]


def _without(symbols: list, covered: set[int], window: int) -> list:
    gone = {at + more for at in covered for more in range(window)}
    return [symbol for at, symbol in enumerate(symbols) if at not in gone]


def test_documents_lose_every_repeated_string(spark):
    texts = [text.encode() for text in _texts(1, 20)]
    counts = Counter(text[at : at + 40] for text in texts for at in range(len(text) - 39))
    expected = {
        key: bytes(_without(list(text), {at for at in range(len(text) - 39) if counts[text[at : at + 40]] > 1}, 40))
        for key, text in enumerate(texts)
    }
    docs = spark.createDataFrame([(key, text.decode()) for key, text in enumerate(texts)], "doc_id long, text string")
    got = without_repeated_bytes(docs, least=40).collect()
    assert {r.doc_id: bytes(r.kept) for r in got} == expected
    assert all(r.n_bytes - r.n_removed == len(r.kept) for r in got)


def test_documents_lose_what_an_earlier_one_holds(spark):
    texts, first, expected = _texts(2, 30), {}, {}
    for key, text in enumerate(texts):
        words = text.split()
        windows = [tuple(words[at : at + 13]) for at in range(len(words) - 12)]
        expected[key] = " ".join(_without(words, {at for at, w in enumerate(windows) if first.get(w, key) < key}, 13))
        for window in windows:
            first.setdefault(window, key)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: bytes(r.kept).decode() for r in without_earlier_passages(docs).collect()} == expected


def test_passage_operators_take_odd_rows(odd_docs, no_docs):
    for remove in (without_repeated_bytes, without_earlier_passages):
        assert remove(odd_docs).count() == odd_docs.count()
        assert remove(no_docs).count() == 0


def test_near_copies_share_a_class(spark):
    chance = random.Random(9)
    base = [[f"w{chance.randint(0, 5000)}" for _ in range(200)] for _ in range(20)]
    rows = []
    for group, words in enumerate(base):
        for copy in range(4):
            edited = list(words)
            edited[chance.randint(0, 199)] = "edited"
            rows.append((group * 10 + copy, " ".join(edited)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.id: r.class_id for r in near_duplicates(docs).collect()} == {key: key // 10 * 10 for key, _ in rows}
    assert without_near_duplicates(docs).count() == 20


def _classes(members, links):
    """The smallest member that each one reaches over links."""
    root = {member: member for member in members}
    for _ in members:
        for one, other in links:
            root[one] = root[other] = min(root[one], root[other])
    return root


def _shingle_sets(seed: int) -> list[np.ndarray]:
    rng = np.random.default_rng(seed)
    base = [rng.integers(0, 60, 40) for _ in range(4)]
    return [np.sort(np.concatenate([base[k % 4][: rng.integers(30, 41)], rng.integers(0, 60, 3)])).astype(np.uint32) for k in range(60)]


def test_classes_are_linked_like_all_pairs():
    for seed in range(20):
        sets = _shingle_sets(seed)
        before = np.array([k if k % 3 else k % 12 for k in range(len(sets))])
        known = list(zip(range(len(sets)), before.tolist()))
        alike = [(a, b) for a in range(len(sets)) for b in range(a) if weighted_jaccard(sets[a], sets[b]) >= 0.8]
        links = links_between_classes([x.tobytes() for x in sets], before, 0.8)
        assert all((max(link), min(link)) in alike for link in links)
        assert _classes(range(len(sets)), known + links) == _classes(range(len(sets)), known + alike)
        assert len(links) < len(set(before.tolist()))


def test_large_crowds_meet_in_blocks(spark):
    sets = _shingle_sets(7)
    rows = [(crowd, k, k, sets[k].tobytes()) for crowd in (1, 2) for k in range(60) if crowd == 1 or k % 2]
    table = spark.createDataFrame(rows, "crowd int, id long, root long, shingles binary")
    contents = table.where("crowd = 1").select("id", "shingles")
    alike = [(a, b) for a in range(60) for b in range(a) if weighted_jaccard(sets[a], sets[b]) >= 0.8]
    for block_bytes in (300, 1 << 20):
        links = links_in_crowds(table.select("crowd", "id", "root"), contents, 0.8, block_bytes).collect()
        assert _classes(range(60), [tuple(link) for link in links]) == _classes(range(60), alike)


def test_a_chain_of_near_copies_is_one_class(spark):
    words = [f"w{i}" for i in range(1000)]
    # Each text drops ten words at its start and adds ten at its end: far ones share nothing.
    rows = [(i, " ".join(words[10 * i : 10 * i + 300])) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.class_id for r in near_duplicates(docs).collect()} == {0}


def test_classes_of_random_texts_equal_those_of_all_pairs(spark):
    chance = random.Random(10)
    texts = []
    for _ in range(60):
        words = [f"w{chance.randint(0, 3000)}" for _ in range(chance.choice([30, 120, 300]))]
        for _ in range(chance.randint(1, 6)):
            for _ in range(chance.randint(0, 4)):
                words[chance.randrange(len(words))] = f"new{chance.randint(0, 99)}"
            texts.append(list(words))
    bags = [Counter(tuple(text[k : k + 5]) for k in range(len(text) - 4)) for text in texts]
    alike = [
        (a, b) for a in range(len(bags)) for b in range(a)
        if (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total()
    ]
    docs = spark.createDataFrame([(k, " ".join(text)) for k, text in enumerate(texts)], "doc_id long, text string")
    found = {r.id: r.class_id for r in near_duplicates(docs).collect()}
    together = sum(found[a] == found[b] for a, b in alike)
    assert len(alike) > 50 and together >= 0.99 * len(alike)
    roots = _classes(range(len(texts)), alike)
    assert all(roots[key] == roots[root] for key, root in found.items())


def test_near_copies_of_odd_rows(odd_docs, no_docs):
    classes = {r.id: r.class_id for r in near_duplicates(odd_docs).collect()}
    assert classes == {1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7}
    # Document 5 is there twice and equals document 4.
    kept = without_near_duplicates(odd_docs.union(odd_docs.where("doc_id in (2, 6)")))
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4, 6, 7]
    assert near_duplicates(no_docs).count() == 0
