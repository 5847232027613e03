"""Periodic runs and frequent phrases against plain searches."""

import random
import re
from collections import Counter

import numpy as np

from rollframe.llm.collocations import collocations, strongest_collocations
from rollframe.llm.periodic_runs import find_runs, periodic_runs, run_digests


def _runs(words: list) -> list[tuple[int, int, int]]:
    """Every maximal stretch with its smallest period, by comparing each word with all before it."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        same = [words[k] == words[k + period] for k in range(len(words) - period)] + [False]
        start = 0
        for at, equal in enumerate(same):
            if equal:
                continue
            length, stretch = at - start + period, words[start : at + period]
            smaller = any(stretch[p:] == stretch[:-p] for p in range(1, period))
            if at > start and length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            start = at + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def _repetitive(chance: random.Random) -> list[int]:
    words = []
    for _ in range(chance.randint(0, 5)):
        some = [chance.randint(1, chance.choice([1, 2, 6])) for _ in range(chance.randint(1, 9))]
        words += (some * chance.randint(1, 7))[: chance.randint(1, 60)]
    return words


def test_runs_equal_a_search_over_all_periods():
    chance, total = random.Random(4), 0
    for _ in range(1500):
        texts = [_repetitive(chance) for _ in range(chance.randint(1, 3))]
        words = np.array([word for text in texts for word in text], np.uint64)
        owner = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
        before = np.cumsum([0, *map(len, texts)])
        expected = [(before[k] + start, *rest) for k, text in enumerate(texts) for start, *rest in _runs(text)]
        assert [tuple(run) for run in find_runs(words, owner)] == expected
        total += len(expected)
    assert total > 1000


def test_texts_keep_one_period_of_each_run(spark):
    chance = random.Random(5)
    texts = [[f"w{word}" for word in _repetitive(chance)] for _ in range(60)]
    docs = spark.createDataFrame([(k, "\t ".join(text)) for k, text in enumerate(texts)], "doc_id long, text string")
    for row in periodic_runs(docs).collect():
        words, runs = texts[row.doc_id], _runs(texts[row.doc_id])
        gone = {at for start, length, period in runs for at in range(start + period, start + length)}
        assert [tuple(run) for run in row.runs] == runs
        assert row.kept == " ".join(word for at, word in enumerate(words) if at not in gone)


def test_longest_run_and_digests_of_odd_rows(spark, odd_docs, no_docs):
    rows = {r.doc_id: r for r in run_digests(periodic_runs(odd_docs)).collect()}
    assert rows[6][1:6] == (1, 0, 3000, 1, 3_000_000)
    assert all(rows[k][1:6] == (0, None, None, None, None) and rows[k].runs_sha256 for k in (1, 2, 3, 4, 5, 7))
    assert periodic_runs(odd_docs).count() == odd_docs.count()
    assert run_digests(periodic_runs(no_docs)).count() == 0


def _collocations(rows: list[tuple[str, str]], least: int) -> set[tuple]:
    counts = {}
    for text, lang in rows:
        of = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\n-\r]", "".join(c.lower() if c.isascii() else c for c in text or "")):
            words = re.findall(r"[^ \t]+", piece)
            of.update(tuple(words[k : k + size]) for size in (1, 2, 3) for k in range(len(words) - size + 1))
    found = set()
    for lang, of in counts.items():
        total = sum(count for phrase, count in of.items() if len(phrase) == 1)
        for phrase, a in of.items():
            inside = [longer for longer in of if len(longer) == 3 and phrase in (longer[:2], longer[1:])]
            if len(phrase) == 1 or a < least or any(of[x] >= least and 2 * of[x] >= a for x in inside):
                continue
            cuts = [(of[phrase[:k]], of[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, (left, right) = min((10**6 * a * a // (x * y), k, (x, y)) for k, (x, y) in enumerate(cuts))
            found.add((lang, " ".join(phrase), a, left, right, total, score))
    return found


def test_collocations_equal_counting_every_phrase(spark):
    chance = random.Random(6)
    vocabulary = ["the", "The", "of", "new", "york", "ÉTÉ", "été", "state", "x", "y"]
    rows = [
        ("".join(chance.choice(vocabulary) + chance.choice([" ", " ", "  ", "\t", ". ", "\n"]) for _ in range(60)), lang)
        for lang in ("en", "fr", None, "language-one", "language-two") for _ in range(8)
    ]
    docs = spark.createDataFrame(rows, "text string, lang string")
    found = [tuple(row) for row in collocations(docs, least=4).collect()]
    assert len(found) == len(set(found)) and set(found) == _collocations(rows, 4)
    ranked = strongest_collocations(docs, most=5, least=4).collect()
    for lang in {row.lang for row in ranked}:
        expected = sorted((-f[6], -f[2], f[1].encode()) for f in set(found) if f[0] == lang)[:5]
        mine = sorted((row for row in ranked if row.lang == lang), key=lambda row: row.rank)
        assert [(-row.score, -row.a, row.phrase.encode()) for row in mine] == expected


def test_phrases_of_odd_rows(odd_docs, no_docs):
    assert {(r.lang, r.phrase, r.a, r.n) for r in collocations(odd_docs).collect()} == {("de", "word word word", 2998, 3003)}
    assert collocations(no_docs).count() == 0
