"""Removing long byte strings that occur more than once in a corpus.

Repeated stretches are brought together in shards.  Each shard gets a suffix
array by induced sorting: suffixes are classed as smaller or larger than their
right neighbour, the leftmost-smaller substrings are named and sorted
recursively, and all other suffixes follow from them in two scans.  The scans
work on whole batches: a stretch of the array can be processed at once as long
as it puts nothing into itself.  Common prefixes are computed in text order,
where only a few have to be counted and the others follow by subtraction.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollframe.llm.corpus import read_corpus_table
from rollframe.llm.repeated_runs import compared, covered, part_count, repeated_segments
from rollframe.llm.text_arrays import text_chunks

LEAST_BYTES = 400
ANCHOR_BYTES = 64
# Corpus text whose repeated stretches make up one shard.
PART_BYTES = 4 << 20


def _induce(text: np.ndarray, smaller: np.ndarray, order: np.ndarray, heads: np.ndarray, forward: bool) -> None:
    """Place the suffixes that follow from those already in ``order``.

    Forward, larger suffixes fill their buckets from the front; backward,
    smaller ones fill them from the back.  ``order`` holds -1 where empty.
    """
    size, at = len(order), 0 if forward else len(order) - 1
    sign, chunk, single = 1 if forward else -1, 64, 64
    fill = heads.copy()
    # Whether a suffix has a left neighbour to place, and that one's first symbol;
    # the last entry answers for empty places.
    wanted = np.zeros(size + 1, bool)
    wanted[1:size] = smaller[:-1] != forward
    symbol = np.roll(text, 1)
    while 0 <= at < size:
        begin = at
        stop = min(size, at + chunk) if forward else max(-1, at - chunk)
        batch = order[at:stop] if forward else order[at : stop if stop >= 0 else None : -1]
        source = wanted[batch].nonzero()[0]
        if len(source):
            before = batch[source]
            letters = symbol[before]
            by = letters.argsort(kind="stable")
            sorted_letters = letters[by]
            place = np.arange(len(by))
            new = np.zeros(len(by), np.int64)
            new[1:] = place[1:] * (sorted_letters[1:] != sorted_letters[:-1])
            rank = place - np.maximum.accumulate(new)
            target = np.empty(len(by), fill.dtype)
            target[by] = fill[sorted_letters] + sign * rank
            # Everything before the first target that lies in this batch is final.
            reach = int(target.min() if forward else target.max())
            if (reach < stop) if forward else (reach > stop):
                stop = reach
                inside = source < abs(stop - at)
                before, letters, target = before[inside], letters[inside], target[inside]
            order[target] = before - 1
            np.add.at(fill, letters, sign)
        at, chunk = stop, max(64, 2 * abs(stop - at))
        if abs(at - begin) >= 32:
            single = 64
            continue
        # Runs of one symbol put each suffix right behind the last; go one by one.
        for at in range(at, min(size, at + single) if forward else max(-1, at - single), sign):
            suffix = order[at]
            if wanted[suffix]:
                letter = symbol[suffix]
                order[fill[letter]] = suffix - 1
                fill[letter] += sign
        at, single = at + sign, min(4096, 2 * single)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The suffix array of whole numbers from 0, by induced sorting."""
    size = len(text)
    if size < 2:
        return np.arange(size)
    # A suffix is smaller than its right neighbour where the next different
    # symbol is larger; the end counts as smaller than any symbol.
    last_of_run = np.append(np.flatnonzero(text[1:] != text[:-1]), size - 1)
    rises = np.append(text[last_of_run[:-1] + 1] > text[last_of_run[:-1]], False)
    smaller = np.repeat(rises, np.diff(np.concatenate([[-1], last_of_run])))
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1

    sizes = np.bincount(text)
    tails = np.cumsum(sizes) - 1
    heads = tails - sizes + 1

    def induced(sorted_leftmost: np.ndarray) -> np.ndarray:
        order = np.full(size, -1, np.int32)
        letters = text[sorted_leftmost]
        if len(letters):
            # They lie at the back of their buckets, in the order given.
            ends = np.searchsorted(letters, letters, "right")
            order[tails[letters] - (ends - 1 - np.arange(len(letters)))] = sorted_leftmost
        last = size - 1
        # The last suffix is larger than the empty one after it and comes first.
        front = heads.copy()
        order[front[text[last]]] = last
        front[text[last]] += 1
        _induce(text, smaller, order, front, True)
        order[smaller[order] & (order >= 0)] = -1
        _induce(text, smaller, order, tails, False)
        return order

    if not len(leftmost):
        return induced(leftmost)
    names = _names(text, leftmost)
    return induced(leftmost[suffix_array(names) if names.max() + 1 < len(names) else np.argsort(names)])


def _names(text: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Number the substrings between leftmost-smaller places by their order."""
    size = len(text)
    lengths = np.diff(leftmost, append=0) + 1
    # The last one goes on past the end of the text and equals no other.
    lengths[-1] = size
    # Several symbols are compared at once, packed into one number.  The end of the
    # text is smaller than any symbol.  Where one substring ends and another goes on,
    # the other still falls and is smaller, so the rest of a number is filled with ones.
    width = (int(text.max()) + 2).bit_length()
    packed, many = np.append(text.astype(np.uint64) + np.uint64(1), np.zeros(64 // width, np.uint64)), 1
    while 2 * many * width <= 64:
        packed = packed[:-many] << np.uint64(many * width) | packed[many:]
        many *= 2
    ones = np.array([(1 << (many - k) * width) - 1 for k in range(many + 1)], np.uint64)

    # A name is at first the number of smaller substrings.
    names, left, step = np.zeros(len(leftmost), np.int64), np.arange(len(leftmost)), 0
    while len(left):
        keys = packed[np.minimum(leftmost[left] + step, size)] | ones[np.clip(lengths[left] - step, 0, many)]
        by = np.lexsort((keys, names[left])) if step else np.argsort(keys)
        left, keys = left[by], keys[by]
        before = names[left]
        group = np.append(True, before[1:] != before[:-1])
        new = group.copy()
        new[1:] |= keys[1:] != keys[:-1]
        names[left] = before + _last_true(new) - _last_true(group)
        alone = new & np.append(new[1:], True)
        step += many
        left = left[~alone & (lengths[left] >= step)]
    used = np.zeros(len(names), bool)
    used[names] = True
    # Small types sort faster.
    return (np.cumsum(used) - 1).astype(np.min_scalar_type(int(used.sum())))[names]


def _last_true(flags: np.ndarray) -> np.ndarray:
    """For each place, the last one up to it where ``flags`` holds."""
    return np.maximum.accumulate(np.where(flags, np.arange(len(flags)), 0))


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each place in a byte string, the prefix its suffix shares with the one before it in ``order``."""
    size = len(text)
    before = np.full(size, -1, np.int32)
    before[order[1:]] = order[:-1]
    place = np.arange(size)
    # Where both suffixes continue a match to the left, the prefix is one shorter than there.
    follows = np.zeros(size, bool)
    follows[1:] = (before[1:] > 0) & (text[:-1] == text[before[1:] - 1])
    counted = np.flatnonzero(~follows)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    words = np.ndarray(size + 1, "<u8", padded, strides=(1,))
    lengths = np.zeros(size, np.int64)
    left = counted[before[counted] >= 0]
    step = 0
    while len(left):
        room = size - np.maximum(left, before[left]) - step
        differ = words[left + step] ^ words[before[left] + step]
        # Ones below the lowest bit that differs.
        same = np.bitwise_count(~differ & (differ - np.uint64(1))) >> 3
        lengths[left] += np.minimum(same, room)
        left = left[(same == 8) & (room > 8)]
        step += 8
    at = np.maximum.accumulate(np.where(follows, 0, place))
    return np.maximum(lengths[at] - (place - at), 0)


def repeated_starts(pieces: list[bytes], least: int) -> np.ndarray:
    """Runs of places in ``pieces`` where a string of ``least`` bytes starts that also starts elsewhere.

    One row per run: piece, first place, number of places.
    """
    joined = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8)
    sizes = np.array([len(piece) + 1 for piece in pieces])
    ends = np.cumsum(sizes)
    # Bytes move up by one so that zero marks only the end of a piece.
    text = joined + np.uint8(1)
    text[ends - 1] = 0
    order = suffix_array(text)
    shared = common_prefixes(text, order)
    long = shared >= least
    again = np.zeros(len(text), bool)
    again[long] = True
    ranks = np.flatnonzero(long[order])
    again[order[ranks - 1]] = True
    again &= np.repeat(ends - 1 - least, sizes) >= np.arange(len(text))
    edges = np.flatnonzero(np.diff(np.concatenate([[False], again, [False]])))
    first, last = edges[::2], edges[1::2]
    piece = np.searchsorted(ends, first, "right")
    return np.column_stack([piece, first - (ends - sizes)[piece], last - first])


def byte_symbols(data: np.ndarray, offsets: np.ndarray):
    place = np.arange(len(data))
    return data, offsets, place, place + 1


def repeated_bytes(docs: DataFrame, least: int = LEAST_BYTES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Places in documents where a string of ``least`` bytes starts that also starts elsewhere.

    Returns ``id``, ``start`` and ``count``.  Texts are UTF-8 bytes, null is
    empty, and a match never crosses documents.  Ids must be whole numbers,
    each on one row.
    """
    texts = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text"))
    parts = part_count(texts, PART_BYTES)
    anchor = min(ANCHOR_BYTES, least)
    found = repeated_segments(texts, byte_symbols, least, anchor, parts, within=True)
    return compared(texts, found, byte_symbols, least, lambda ids, pieces: repeated_starts(pieces, least))


def without_repeated_bytes(docs: DataFrame, least: int = LEAST_BYTES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every byte that a repeated string covers.

    Returns one row per input row: the id, ``kept`` (the bytes that are left),
    ``n_bytes``, ``n_removed`` and ``n_spans``.
    """
    texts = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text"))
    runs = repeated_bytes(docs, least, id_column, text_column)
    runs = runs.groupBy("id").agg(F.collect_list(F.struct("start", "count")).alias("runs"))

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches, "text"):
            kept, removed, spans = [], [], []
            for k, found in enumerate(rows.column(2)):
                text = data[offsets[k] : offsets[k + 1]]
                gone = np.zeros(len(text), bool)
                if found.is_valid and len(found.values):
                    starts, counts = (found.values.field(f).to_numpy() for f in range(2))
                    gone = covered(starts, counts, least, len(text))
                kept.append(bytes(text[~gone]))
                removed.append(int(gone.sum()))
                spans.append(int(np.count_nonzero(np.diff(np.concatenate([[False], gone])) & gone)))
            yield pa.record_batch(
                [rows.column(0), pa.array(kept, pa.binary()), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()),
                 pa.array(spans, pa.int64())],
                ["id", "kept", "n_bytes", "n_removed", "n_spans"],
            )

    cleaned = texts.join(runs, "id", "left").select("id", "text", "runs").mapInArrow(
        remove, "id long, kept binary, n_bytes long, n_removed long, n_spans long"
    )
    return cleaned.withColumnRenamed("id", id_column)


def documents_without_repeated_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document, as a digest."""
    cleaned = without_repeated_bytes(read_corpus_table(spark, tables, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
