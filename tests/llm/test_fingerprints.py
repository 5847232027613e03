"""Fingerprints, their links and groups against comparing all pairs."""

import random
import re

import numpy as np
import xxhash

from rollframe.llm.fingerprints import covering_masks, fingerprint, fingerprint_groups, forest, word_pieces
from test_components import _roots


def _fingerprint(text: str) -> int:
    words = re.findall(r"[^ \t-\r]+", "".join(c.lower() if c.isascii() else c for c in text))
    runs = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), seed=42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_any_three_positions_are_left_out_of_some_mask():
    masks = covering_masks(3)
    assert len(masks) == 15
    chance = random.Random(1)
    for _ in range(3000):
        changed = sum(1 << bit for bit in chance.sample(range(64), 3))
        assert any(mask & changed == 0 for mask in masks)


def test_long_texts_are_read_in_pieces():
    text = b" ".join(b"%d" % number for number in range(2000))
    pieces = list(word_pieces(text, 2, piece_bytes=100))
    assert len(pieces) > 50
    assert [run for words in pieces for run in zip(words, words[1:], words[2:])] == list(
        zip(text.split(), text.split()[1:], text.split()[2:])
    )


def test_forest_connects_like_all_pairs():
    rng = np.random.default_rng(2)
    for size in (0, 1, 2, 50, 200):
        prints = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 14, (size, 4)).astype(np.uint64), axis=1, initial=0)
        prints = np.unique(prints.astype(np.uint64))
        pairs = [(a, b) for a in range(len(prints)) for b in range(a) if int(prints[a] ^ prints[b]).bit_count() <= 2]
        links = list(zip(*(side.tolist() for side in forest(prints, 2))))
        assert _roots(links) == _roots(pairs) and len(links) == len(_roots(pairs))


def test_groups_equal_those_of_all_pairs(spark):
    chance = random.Random(3)
    rows = []
    for group in range(40):
        words = [f"W{chance.randint(0, 900)}é" for _ in range(chance.choice([2, 40, 300]))]
        for copy in range(chance.randint(1, 12)):
            words[chance.randrange(len(words))] = f"edit{copy}"
            rows.append((group * 100 + copy, " \n".join(words)))
    prints = {key: _fingerprint(text) for key, text in rows}
    roots = _roots([(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3])
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in fingerprint_groups(docs).collect()}
    assert found == {key: (f"{prints[key]:016x}", roots.get(key, key)) for key in prints}
    assert 0 < len(roots) < len(rows) - 40


def test_large_crowds_are_compared_in_blocks(spark):
    from rollframe.llm.fingerprints import links_between

    # Neighbours in Gray code differ in one bit, so all 300 hang together.
    prints = spark.createDataFrame([(k, k ^ k >> 1) for k in range(300)], "id long, print long")
    links = [tuple(row) for row in links_between(prints, block=40).collect()]
    assert set(_roots(links).values()) == {0} and len(_roots(links)) == 299


def test_odd_rows(spark, odd_docs, no_docs):
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in fingerprint_groups(odd_docs).collect()}
    assert {found[k] for k in (1, 2, 3)} == {("0" * 16, 1)} and found[5] == found[4]
    assert fingerprint_groups(odd_docs).count() == odd_docs.count()
    assert fingerprint_groups(no_docs).count() == 0
    nameless = spark.createDataFrame([(None, "a b"), (None, "far away from it")], "doc_id long, text string")
    assert [r.component_id for r in fingerprint_groups(nameless).collect()] == [None, None]
    assert fingerprint("one two".encode()) == fingerprint(" ONE\ttwo ".encode())
