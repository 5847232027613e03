"""Removing passages that an earlier document already holds.

A suffix automaton recognises every word sequence of the texts it was built
from.  Streaming a document through it gives, at each word, the longest
sequence ending there that an earlier document contains (its matching
statistics); where that reaches the window length, the window is a repeat.

One automaton of a whole corpus fits nowhere, and passing every document
through the automata of all shards would take work that grows with the square
of the corpus.  So each shard holds the automaton of only those passages that
can match each other, and the documents' passages go to their shard.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollframe.llm.corpus import read_corpus_table
from rollframe.llm.repeated_runs import compared, covered, part_count, repeated_segments
from rollframe.llm.text_arrays import span_hashes, spans, text_chunks

WINDOW_WORDS = 13
ANCHOR_WORDS = 6
# Corpus text whose repeated passages make up one shard.
PART_BYTES = 2 << 20


class SuffixAutomaton:
    """Recognises every run of words of the texts added so far."""

    def __init__(self) -> None:
        self.steps: list[dict[bytes, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]

    def _state(self, steps: dict[bytes, int], link: int, length: int) -> int:
        self.steps.append(steps)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.links) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state for ``word`` after ``state`` that holds nothing longer."""
        steps, links, lengths = self.steps, self.links, self.lengths
        target = steps[state][word]
        if lengths[target] == lengths[state] + 1:
            return target
        copy = self._state(dict(steps[target]), links[target], lengths[state] + 1)
        links[target] = copy
        while state >= 0 and steps[state].get(word) == target:
            steps[state][word] = copy
            state = links[state]
        return copy

    def add(self, words: list[bytes]) -> None:
        steps, links, lengths = self.steps, self.links, self.lengths
        last = 0
        for word in words:
            if word in steps[last]:
                last = self._split(last, word)
                continue
            new = self._state({}, 0, lengths[last] + 1)
            state = last
            while state >= 0 and word not in steps[state]:
                steps[state][word] = new
                state = links[state]
            if state >= 0:
                links[new] = self._split(state, word)
            last = new

    def matches(self, words: list[bytes]) -> list[int]:
        """For each word, the length of the longest known run that ends with it."""
        steps, links, lengths = self.steps, self.links, self.lengths
        state, length, out = 0, 0, []
        for word in words:
            while state and word not in steps[state]:
                state = links[state]
                length = lengths[state]
            if word in steps[state]:
                state = steps[state][word]
                length += 1
            out.append(length)
        return out


def earlier_windows(ids: list[int], pieces: list[bytes], window: int) -> np.ndarray:
    """Runs of windows in ``pieces`` that also start in a piece with a smaller id.

    Pieces are in order of their ids.  One row per run: piece, first window,
    number of windows.
    """
    known, runs = SuffixAutomaton(), []
    for _, same in groupby(range(len(ids)), ids.__getitem__):
        new = []
        for piece in same:
            words = pieces[piece].split()
            lengths = known.matches(words)
            repeated = np.array(lengths[window - 1 :]) >= window
            edges = np.flatnonzero(np.diff(np.concatenate([[False], repeated, [False]]).astype(np.int8)))
            runs += [(piece, start, stop - start) for start, stop in zip(edges[::2], edges[1::2])]
            if words and lengths[-1] < len(words):
                new.append(words)
        for words in new:
            known.add(words)
    return np.array(runs, np.int64).reshape(-1, 3)


def word_symbols(data: np.ndarray, offsets: np.ndarray):
    starts, ends, text = spans(data, offsets)
    return span_hashes(data, starts, ends), np.searchsorted(text, np.arange(len(offsets))), starts, ends


def without_earlier_passages(docs: DataFrame, window: int = WINDOW_WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every word that a window of an earlier document covers.

    Words are separated by ASCII white space and otherwise taken as they are; a
    document is earlier when its id is smaller.  Returns one row per input row:
    the id, ``kept`` (the words that are left, joined by single spaces),
    ``n_words`` and ``n_removed``.  A null text has no words.  Ids must be
    whole numbers, each on one row.
    """
    texts = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text"))
    anchor = min(ANCHOR_WORDS, window)
    found = repeated_segments(texts, word_symbols, window, anchor, part_count(texts, PART_BYTES), within=False)
    runs = compared(texts, found, word_symbols, window, lambda ids, pieces: earlier_windows(ids, pieces, window))
    runs = runs.groupBy("id").agg(F.collect_list(F.struct("start", "count")).alias("runs"))

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches, "text"):
            kept, total, removed = [], [], []
            for k, found in enumerate(rows.column(2)):
                words = bytes(data[offsets[k] : offsets[k + 1]]).split()
                total.append(len(words))
                if found.is_valid and len(found.values):
                    starts, counts = (found.values.field(f).to_numpy() for f in range(2))
                    words = list(compress(words, ~covered(starts, counts, window, len(words))))
                kept.append(b" ".join(words))
                removed.append(total[-1] - len(words))
            yield pa.record_batch(
                [rows.column(0), pa.array(kept, pa.binary()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
                ["id", "kept", "n_words", "n_removed"],
            )

    cleaned = texts.join(runs, "id", "left").select("id", "text", "runs").mapInArrow(
        remove, "id long, kept binary, n_words long, n_removed long"
    )
    return cleaned.withColumnRenamed("id", id_column)


def documents_without_earlier_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document, as a digest."""
    cleaned = without_earlier_passages(read_corpus_table(spark, tables, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
