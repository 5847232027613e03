"""Stretches of text that repeat the same few words over and over.

A run is a stretch of words that equal the word ``period`` places before them,
over at least ``REPEATS`` periods.  Each of its words therefore occurs that
often within the run, so a word that is rarer in its part of the text lies in
no run and splits that part.  Parts are split again until no word is too rare.
What survives is little in ordinary text and is scanned for lags: where windows
of words keep coming back at the same distance, that distance is a period.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollframe.llm.text_arrays import mixed, span_hashes, spans, text_chunks

REPEATS = 4
LEAST_WORDS = 6

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _keyed(values: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Values that are equal only where both value and group are."""
    return mixed(values + mixed(group.astype(np.uint64) + _STEP))


def _starts(group: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Where a new stretch of neighbouring places in one group starts."""
    new = np.ones(len(place), bool)
    new[1:] = (group[1:] != group[:-1]) | (place[1:] != place[:-1] + 1)
    return np.flatnonzero(new)


def frequent_parts(words: np.ndarray, text: np.ndarray, repeats: int = REPEATS, least: int = LEAST_WORDS) -> np.ndarray:
    """Places of the words that survive splitting at rare ones, in order.

    Neighbouring places of one text are one part; every word occurs at least
    ``repeats`` times in its part.
    """
    place, part, settled = np.arange(len(words)), text, [np.zeros(0, np.int64)]
    while len(place):
        first = _starts(part, place)
        sizes = np.diff(np.append(first, len(place)))
        long = np.repeat(sizes >= least, sizes)
        part = np.repeat(np.arange(len(first)), sizes)[long]
        place = place[long]
        if not len(place):
            break
        _, word, counts = np.unique(_keyed(words[place], part), return_inverse=True, return_counts=True)
        often = counts[word] >= repeats
        first = np.flatnonzero(np.diff(part, prepend=-1))
        stable = np.repeat(np.logical_and.reduceat(often, first), np.diff(np.append(first, len(place))))
        settled.append(place[stable])
        part, place = part[often & ~stable], place[often & ~stable]
    return np.sort(np.concatenate(settled))


def find_runs(words: np.ndarray, text: np.ndarray, repeats: int = REPEATS, least: int = LEAST_WORDS) -> np.ndarray:
    """All runs as rows of (first word, length, period), ordered by first word, then period.

    ``words`` has one number per word and ``text`` the text that it belongs to.
    A window at least as long as the period comes back within a run after
    exactly one period, so each width of windows finds the periods from half of
    it up to it.
    """
    place = frequent_parts(words, text, repeats, least)
    symbols, width, found = words[place], 1, [np.zeros((0, 3), np.int64)]
    part = text[place]
    while len(place):
        first = _starts(part, place)
        sizes = np.diff(np.append(first, len(place)))
        part = np.repeat(np.arange(len(first)), sizes)
        # A window must end within its part.
        inside = np.flatnonzero(np.arange(len(place)) + width <= np.repeat(first + sizes, sizes))
        keys = _keyed(symbols[inside], part[inside])
        order = np.argsort(keys, kind="stable")
        again = keys[order][1:] == keys[order][:-1]
        lag = np.zeros(len(place), np.int64)
        lag[inside[order[:-1][again]]] = (inside[order[1:]] - inside[order[:-1]])[again]
        new = np.ones(len(lag), bool)
        new[1:] = (lag[1:] != lag[:-1]) | (part[1:] != part[:-1])
        start = np.flatnonzero(new)
        period = lag[start]
        length = np.diff(np.append(start, len(lag))) + width + period - 1
        run = (2 * period > width) & (period <= width) & (length >= np.maximum(least, repeats * period))
        found.append(np.stack([place[start[run]], length[run], period[run]], axis=1))
        # Runs of longer periods need longer parts and windows.
        longer = np.repeat(sizes >= repeats * (width + 1), sizes)
        following = np.append(symbols[width:], np.zeros(width, np.uint64))
        symbols = mixed(symbols * _STEP + following)[longer]
        place, part, width = place[longer], part[longer], 2 * width
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def periodic_runs(
    docs: DataFrame,
    repeats: int = REPEATS,
    least: int = LEAST_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find the runs of every text and what is left when each keeps one period.

    Returns one row per input row: the id, ``runs`` (start, length and period in
    words, ordered by start and period) and ``kept``, the words that are in the
    first period of every run that holds them, or in none, joined by single
    spaces.  Words are separated by ASCII white space and compared as they are.
    Null texts have no words.  Repeated rows are treated each on its own, and
    other columns are ignored, whatever their names.
    """

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches, "text"):
            starts, ends, text = spans(data, offsets)
            runs = find_runs(span_hashes(data, starts, ends), text, repeats, least)
            first_word = np.searchsorted(text, np.arange(len(rows) + 1))
            bounds = np.searchsorted(runs[:, 0], first_word)
            step = np.zeros(len(text) + 1, np.int64)
            np.add.at(step, runs[:, 0] + runs[:, 2], 1)
            np.add.at(step, runs[:, 0] + runs[:, 1], -1)
            fresh = np.cumsum(step[:-1]) == 0
            kept = []
            for k in range(len(rows)):
                words = bytes(data[offsets[k] : offsets[k + 1]]).split()
                if bounds[k] < bounds[k + 1]:
                    words = compress(words, fresh[first_word[k] : first_word[k + 1]])
                kept.append(b" ".join(words))
            runs[:, 0] -= first_word[text[runs[:, 0]]]
            fields = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], ["start", "length", "period"])
            yield pa.record_batch(
                [rows.column(0), pa.ListArray.from_arrays(bounds.astype(np.int32), fields), pa.array(kept, pa.binary()).cast(pa.string())],
                ["id", "runs", "kept"],
            )

    slim = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    kind = slim.schema["id"].dataType.simpleString()
    found = slim.mapInArrow(scan, f"id {kind}, runs array<struct<start:long,length:long,period:long>>, kept string")
    return found.withColumnRenamed("id", id_column)


def run_digests(found: DataFrame) -> DataFrame:
    """Sum up the result of ``periodic_runs``: the longest run of each text and digests of the rest.

    Of equally long runs the one that starts first counts, then the one with the
    smaller period.  Without runs, the longest is null.
    """
    ranked = F.transform("runs", lambda run: F.struct(run.length, -run.start, -run.period, run.start, run.period))
    longest = F.array_max(ranked)
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        *[c for c in found.columns if c not in ("runs", "kept")],
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        F.col("longest.length").alias("length"),
        F.col("longest.period").alias("period"),
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("kept", 256).alias("collapsed_sha256"),
    )
